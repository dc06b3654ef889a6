"""Ready-made runs of the library over a folder of Parquet tables.

Each query takes a session and that folder, and returns a DataFrame. One that stores tables does so
in a temporary lake and returns what it reads back. Beside each module, a ``_sql`` module states the
same results as plain DuckDB SQL, which the tests compare with.

The folder holds these tables, each as ``<name>.parquet``:

=================== ==============================================================================
``api_pages``       Saved responses of the paged API, one row per page.
``issue_pages``     The same for issues.
``repo_feed``       Delivered repository records, typed and nested, with times as ISO text.
``repo_json``       Lines of a JSON export whose shape drifts.
``raw_repos``       Landed repository versions, flattened, with ``raw_repo_topics`` as child table.
``raw_issues``      Landed issue versions.
``cursor_state``    Each organisation's saved cursor and the ids seen at it.
``load_log``        The audit trail of the landed tables.
``raw_schema``      The stored schema of ``raw_repos``.
``events``          A source of another shape.
=================== ==============================================================================
"""

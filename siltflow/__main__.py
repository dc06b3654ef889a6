"""Entry point for ``python -m siltflow``."""

from siltflow.cli import main

if __name__ == "__main__":
    main()

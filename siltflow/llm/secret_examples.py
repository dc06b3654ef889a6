"""Synthetic training data for the secret tagger: random secrets and hard negatives embedded in ordinary text.

Labelled real secrets cannot be shared, so values are generated at random in realistic formats.
In a template, ``{hex:8-12}`` expands to 8 to 12 random hex characters, ``{word}`` to a corpus word,
and ``«`` and ``»`` delimit the secret.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_ALPHABETS = {
    "digits": string.digits,
    "hex": string.digits + "abcdef",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url": string.ascii_letters + string.digits + "-_",
    "symbol": "!#$%*^~",
}

_CHOICES = {
    "name": "password passwd pwd passphrase secret token api_key apiKey access_key client_secret auth_token "
    "private_key credential DB_PASSWORD SECRET_KEY API_TOKEN DB_PASS".split(),
    "setting": "user host port name version timeout level color path id mode region format".split(),
    "value": [
        "{hex:12-40}",
        "{mixed:10-40}",
        "{mixed:2}{base64:16-40}{mixed:2}",
        "{mixed:3}{url:12-30}{mixed:3}",
        "{mixed:3-9}{symbol:1}{mixed:3-9}",
        "{mixed:2-6}{symbol:1-2}{mixed:1-5}{symbol:1}{mixed:2-6}",
        "{upper:4-5}-{upper:4-5}-{upper:4-5}-{upper:4-5}",
    ],
    "plain": [
        "{word}",
        "{digits:1-5}",
        "{word}-{word}-{digits:1}",
        "{digits:1}.{digits:1-2}.{digits:1}",
        "true",
    ],
}

# Publicly documented provider key formats and common contexts in which secrets appear.
SECRET_TEMPLATES = (
    "{name}=«{value}»",
    "{name}: «{value}»",
    '{name} = "«{value}»"',
    "{name} = '«{lower:4-8}{digits:2-4}»'",
    '"{name}": "«{value}»",',
    "{name} => '«{value}»',",
    "<{name}>«{value}»</{name}>",
    "the {name} is «{value}»",
    "Authorization: Bearer «{value}»",
    "{lower:4-8}://{lower:3-8}:«{mixed:8-20}»@{lower:4-9}.example.com/{word}",
    "«AKIA{upper:16}»",
    "«ASIA{upper:16}»",
    "«AIza{url:34}{mixed:1}»",
    "«ghp_{mixed:36}»",
    "«glpat-{mixed:20}»",
    "«sk_live_{mixed:24}»",
    "«sk-{mixed:32-48}»",
    "«xoxb-{digits:11-13}-{digits:11-13}-{mixed:24}»",
    "«eyJ{mixed:17-33}.eyJ{mixed:30-70}.{url:42}{mixed:1}»",
    "«{mixed:28-48}»",
    "«{hex:32-64}»",
)

# Hard negatives that resemble secrets: personal data, identifiers, placeholders and keyword mentions.
NEGATIVE_TEMPLATES = (
    "{lower:3-8}.{digits:1-3}@{lower:4}{digits:0-1}.example.com",
    "{digits:1-3}.{digits:1-3}.{digits:1-3}.{digits:1-3}",
    "+1 ({digits:3}) {digits:3}-{digits:4}",
    "{digits:8-19}",
    "{digits:4}-{digits:2}-{digits:2}T{digits:2}:{digits:2}:{digits:2}Z",
    "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
    "{word} {upper:4-5}-{upper:4-5}-{upper:4-5}-{upper:4-5}",
    "commit {hex:7-10}",
    "Version {digits:1}.{digits:1}.",
    "https://{lower:4-9}.example.org/{word}/{digits:2-6}?{setting}={plain}",
    "https://{lower:4-9}.org/{word}/v{digits:1}/{word}-{word}.html",
    "/{word}/{word}_{digits:1-4}.{lower:3}",
    "{word}{symbol:1-3}{word}",
    "{lower:1-3}{digits:1}{lower:1-3}{symbol:1}{lower:1-4}",
    "<{setting}>{plain}</{setting}>",
    "{word}{Word}{Word}{Word}",
    "{word}{word}{word}{word}",
    "{WORD}{WORD}{WORD}!! {WORD}_{WORD}",
    "{word}{digits:1-4}",
    "{setting}={plain}",
    '{setting} = "{plain}"',
    "{word}: {word}",
    "{name} = None",
    "{name}=${{WORD}}",
    '{name} = os.environ["{WORD}"]',
    "the {name} is {word}",
    "{name} {word}",
)

_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?::(\d+)(?:-(\d+))?)?\}")
_FALLBACK_TEXT = "some plain words stand in for a corpus that has no text of its own"


class Example(NamedTuple):
    """A text and its secret spans, as (start, exclusive end) code point offsets."""

    text: str
    spans: Sequence[tuple[int, int]]


def generate_examples(
    background: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Generate snippets of ``background`` prose, config and code. Half contain one secret each."""
    rng = random.Random(seed)
    words = (
        " ".join([*background, _FALLBACK_TEXT])
        .replace("«", " ")
        .replace("»", " ")
        .split()
    )
    alpha_words = [word.lower() for word in words if word.isalpha()]

    def expand_placeholder(match: re.Match) -> str:
        kind, min_length, max_length = match.groups()
        if kind in _ALPHABETS:
            return "".join(
                rng.choices(
                    _ALPHABETS[kind],
                    k=rng.randint(int(min_length), int(max_length or min_length)),
                )
            )
        if kind in _CHOICES:
            return _PLACEHOLDER_PATTERN.sub(
                expand_placeholder, rng.choice(_CHOICES[kind])
            )
        return {"word": str.lower, "Word": str.title, "WORD": str.upper}[kind](
            rng.choice(alpha_words)
        )

    def generate_context(separator: str) -> list[str]:
        if separator == " ":
            start = rng.randrange(len(words))
            return words[start : start + rng.randint(0, 6)]
        return [
            _PLACEHOLDER_PATTERN.sub(expand_placeholder, "{setting} = {plain}")
            for _ in range(rng.randint(1, 2))
        ]

    for i in range(count):
        separator = rng.choice([" ", " ", " ", "\n", ";\n"])
        snippet = _PLACEHOLDER_PATTERN.sub(
            expand_placeholder,
            rng.choice(NEGATIVE_TEMPLATES if i % 2 else SECRET_TEMPLATES),
        )
        annotated = separator.join(
            [*generate_context(separator), snippet, *generate_context(separator)]
        )
        spans = (
            [(annotated.index("«"), annotated.index("»") - 1)]
            if "«" in annotated
            else []
        )
        yield Example(annotated.replace("«", "").replace("»", ""), spans)

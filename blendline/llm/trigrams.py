"""Boolean trigram queries of regular expressions.

A text can match a pattern only if it holds the trigrams of the pattern's fixed
parts. ``trigram_query`` derives them from the parsed pattern as a list of
clauses, all of which must hold; a clause is a list of alternatives, of which one
must hold; an alternative is a set of trigrams, all of which the lower-cased text
must contain. A pattern without a fixed part of three characters has no clause.
"""

from __future__ import annotations

import re
from itertools import product

#: Fixed parts are followed through at most this many spellings.
MOST_SPELLINGS = 32

Clause = list[frozenset[str]]


def trigrams(word: str) -> frozenset[str]:
    return frozenset(word[i:i + 3] for i in range(len(word) - 2))


class _Reader:
    """Walks a parsed pattern and keeps the spellings of its current fixed part."""

    def __init__(self) -> None:
        self.spellings, self.clauses = [""], []

    def close(self) -> None:
        """End the fixed part: it becomes a clause if every spelling has a trigram."""
        if all(len(word) >= 3 for word in self.spellings):
            self.clauses.append(sorted({trigrams(word) for word in self.spellings}, key=sorted))
        self.spellings = [""]

    def extend(self, options: list[str]) -> None:
        if len(self.spellings) * len(options) > MOST_SPELLINGS:
            self.close()
        self.spellings = ["".join(pair) for pair in product(self.spellings, options)]

    def read(self, items) -> None:
        for kind, value in items:
            name = str(kind)
            if name == "SUBPATTERN":
                self.read(value[-1])
            elif (options := spellings([(kind, value)])) is not None:
                self.extend(options)
            else:
                self.close()
                if name == "MAX_REPEAT" and value[0] > 0:
                    self.read(value[2])
                    self.close()


def spellings(items) -> list[str] | None:
    """All lower-cased texts that parsed items match, or None if not a few fixed ones."""
    found = [""]
    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            options = [chr(value).lower()]
        elif name == "SUBPATTERN":
            options = spellings(value[-1])
        elif name == "BRANCH":
            parts = [spellings(branch) for branch in value[1]]
            options = None if None in parts else sorted({s for part in parts for s in part})
        elif name == "MAX_REPEAT" and tuple(value[:2]) == (0, 1) and len(value[2]) == 1 \
                and str(value[2][0][0]) == "LITERAL":
            options = ["", *spellings(value[2])]
        else:
            options = None
        if options is None or len(found) * len(options) > MOST_SPELLINGS:
            return None
        found = [a + b for a, b in product(found, options)]
    return found


def trigram_query(pattern: str) -> list[Clause]:
    reader = _Reader()
    reader.read(re._parser.parse(pattern))
    reader.close()
    return reader.clauses

"""URL filtering with a bit-parallel wildcard automaton (Shift-And, Baeza-Yates and Gonnet, 1992).

Glob characters map to bits of a state vector that spans as many 64-bit words as needed. Each URL character
advances all globs at once with one shift and two masks, without backtracking.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, regexp_extract, struct, translate

from flatsift.llm.arrays import code_points, map_characters
from flatsift.llm.batches import (
    BATCH_BYTES,
    apply_arrow_batches,
    struct_array,
    text_or_empty,
    with_struct_fields,
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_GLOB_TOKEN_PATTERN = re.compile(r"\*\*+|.", re.DOTALL)
_WORD_BITS = 64


@dataclass(frozen=True)
class Rule:
    """Filter rule that assigns `verdict` to URLs whose concatenated host and path fully match one of `globs`.

    `?` matches one character other than `/`, `*` matches zero or more such characters, and `**` matches any string.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]

    @classmethod
    def for_glob(cls, verdict: str, glob: str) -> "Rule":
        return cls(glob, verdict, (glob,))

    @classmethod
    def for_site(cls, verdict: str, host: str, path: str = "/") -> "Rule":
        """Create a rule matching URLs on `host` or its subdomains whose path starts with `path`."""
        site_glob = f"{host}{path}**"
        return cls(host + path, verdict, (site_glob, f"*.{site_glob}"))


def extract_host(url_col: str) -> Column:
    """Extract the host, from the first `://` to the next `/`, `?` or `#`, lowercasing A-Z. Empty without a `://`."""
    return translate(
        regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url_col: str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    df: DataFrame, rules: Sequence[Rule], url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule` name and `verdict`, without a shuffle.

    The matching rule with the longest name takes precedence, with ties broken by input order. If no rule matches,
    `rule` is null and the verdict is `default`. Null, empty or schemeless URLs get an empty host and path. URLs are
    never truncated, and duplicate rows get identical results.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    automaton = GlobAutomaton([glob for rule in sorted_rules for glob in rule.globs])
    rule_names = pa.array(
        [rule.name for rule in sorted_rules for _ in rule.globs] + [None], pa.string()
    )
    verdicts = pa.array(
        [rule.verdict for rule in sorted_rules for _ in rule.globs] + [default]
    )

    def match_rules(normalized_urls: pa.Array) -> pa.Array:
        glob_indices = automaton.first_match(normalized_urls)
        return struct_array(
            rule=rule_names.take(glob_indices), verdict=verdicts.take(glob_indices)
        )

    # State memory per batch grows with the rule set, so use smaller batches for large rule sets.
    batch_bytes = BATCH_BYTES // (1 + automaton.n_words // 256)
    parsed_df = with_struct_fields(
        df,
        struct(
            extract_host(url_col).alias("host"), extract_path(url_col).alias("path")
        ),
    )
    rule_match = apply_arrow_batches(
        match_rules,
        "rule string, verdict string",
        concat("host", "path"),
        max_bytes=batch_bytes,
    )
    return with_struct_fields(parsed_df, rule_match)


class GlobAutomaton:
    """Matcher that packs globs into one bit vector. Each glob has a start bit plus one bit per required character."""

    def __init__(self, globs: Sequence[str]):
        # Characters that appear in no glob are equivalent and share mask row 0.
        self._row_of = {
            character: row
            for row, character in enumerate(sorted({"/", *"".join(globs)}), start=1)
        }
        widths = np.array([1 + len(glob.replace("*", "")) for glob in globs], np.int64)
        self._final_bits = widths.cumsum() - 1
        self.n_words = int(widths.sum()) // _WORD_BITS + 1
        self._enters, self._stays = np.zeros(
            (2, len(self._row_of) + 1, self.n_words), np.uint64
        )
        self._start, self._final = np.zeros((2, self.n_words), np.uint64)

        not_slash = np.arange(len(self._enters)) != self._row_of["/"]
        for glob, bit in zip(
            globs, (self._final_bits - widths + 1).tolist(), strict=True
        ):
            _set_bit(self._start, ..., bit)
            for token in _GLOB_TOKEN_PATTERN.findall(glob):
                if token.startswith("*"):
                    _set_bit(self._stays, not_slash if token == "*" else ..., bit)
                else:
                    bit += 1
                    _set_bit(
                        self._enters,
                        not_slash if token == "?" else self._row_of[token],
                        bit,
                    )
            _set_bit(self._final, ..., bit)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each text, or the number of globs if none matches."""
        codes, offsets = code_points(texts)
        mask_rows = map_characters(
            codes, lambda character: self._row_of.get(character, 0)
        )
        # Process all texts in lockstep. Sorting by length keeps the unfinished texts in the trailing rows.
        order = np.argsort(np.diff(offsets))
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        states = np.tile(self._start, (len(texts), 1))
        for position, n_finished in enumerate(
            lengths.searchsorted(np.arange(lengths[-1]), "right").tolist()
        ):
            active_states = states[n_finished:]
            rows = mask_rows[starts[n_finished:] + position]
            shifted = active_states << 1
            shifted[:, 1:] |= active_states[:, :-1] >> (_WORD_BITS - 1)
            active_states &= self._stays[rows]
            active_states |= shifted & self._enters[rows]

        accepted = np.unpackbits(
            (states & self._final).astype("<u8").view(np.uint8),
            axis=1,
            bitorder="little",
        )
        glob_indices = self._final_bits.searchsorted(accepted.argmax(axis=1))
        return np.where(accepted.any(axis=1), glob_indices, len(self._final_bits))[
            np.argsort(order)
        ]


def _set_bit(masks: np.ndarray, rows: object, bit: int) -> None:
    masks[rows, bit // _WORD_BITS] |= np.uint64(1 << bit % _WORD_BITS)

"""Entity mention detection that matches many entities in a single pass over each text."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.patterns import contains_pattern, is_valid_pattern
from moodmill.session import ship_package

MAX_NAMES_PER_PASS = 100_000

_PLAIN_NAME = re.compile(r"[^\\.^$|()\[\]{}*+?]+")


def find_mentioned_entities(text: str, entities: DataFrame) -> Column:
    """Return an array column of the `entities.entity` values that match within the `text` column.

    As elsewhere, entity names are case-insensitive regexes, and invalid ones match nothing. To avoid a
    cross join of texts and names, literal names (the vast majority) share one Aho-Corasick automaton.
    Only names with regex syntax are evaluated individually.
    """
    ship_package(entities.sparkSession)
    return _match_entities(
        text,
        entities.select("entity").distinct().filter(is_valid_pattern("entity")),
        bit=0,
    )


def _match_entities(text: str, valid_entities: DataFrame, bit: int) -> Column:
    """Build the match expression, recursively splitting on a hash `bit` if one automaton cannot hold all names."""
    names = [row.entity for row in valid_entities.take(MAX_NAMES_PER_PASS + 1)]
    if len(names) > MAX_NAMES_PER_PASS:
        splits = (
            valid_entities.filter(f"getbit(xxhash64(entity), {bit}) = {bit_value}")
            for bit_value in (0, 1)
        )
        return F.concat(*(_match_entities(text, split, bit + 1) for split in splits))
    literals = []
    arrow_patterns = []
    jvm_patterns = []
    for name in names:
        if _PLAIN_NAME.fullmatch(name):
            literals.append(name)
        else:
            (arrow_patterns if _arrow_supports_pattern(name) else jvm_patterns).append(
                name
            )

    @F.arrow_udf("array<string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_EntityMatcher(literals, arrow_patterns), batches)

    jvm_matches = F.filter(
        F.lit(jvm_patterns).cast("array<string>"),
        lambda name: contains_pattern(text, name),
    )
    return F.concat(search(text), jvm_matches)


class _EntityMatcher:
    """Finds the literal names and regex patterns that match each text in an Arrow array."""

    def __init__(self, literals: Sequence[str], patterns: Sequence[str]):
        self._patterns = patterns
        case_variants = defaultdict(list)
        for name, folded_name in zip(
            literals, _fold_case(pa.array(literals, pa.string()))
        ):
            case_variants[folded_name].append(name)
        self._automaton = ahocorasick.Automaton()
        for folded_name, names in case_variants.items():
            self._automaton.add_word(folded_name, names)
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the matches for each text, using dictionary encoding to search duplicates only once."""
        encoded = texts.dictionary_encode(null_encoding="encode")
        return self._names_in(encoded.dictionary).take(encoded.indices)

    def _names_in(self, texts: pa.Array) -> pa.Array:
        matches = [
            self._plain_names_in(folded_text) for folded_text in _fold_case(texts)
        ]
        for pattern in self._patterns:
            for index in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern, ignore_case=True)
            ).to_pylist():
                matches[index].append(pattern)
        return pa.array(matches, pa.list_(pa.string()))

    def _plain_names_in(self, folded_text: str | None) -> list[str]:
        if not (folded_text and len(self._automaton)):
            return []
        return list(
            {name for _, names in self._automaton.iter(folded_text) for name in names}
        )


def _fold_case(texts: pa.Array) -> list[str | None]:
    """Upper-case and then lower-case each character, matching the JVM's case-insensitive regex comparison."""
    return pc.utf8_lower(pc.utf8_upper(texts)).to_pylist()


def _arrow_supports_pattern(pattern: str) -> bool:
    """Return whether Arrow can compile `pattern`. Its engine is much faster but lacks lookaround and backreferences."""
    try:
        pc.match_substring_regex(pa.array([""]), pattern)
    except pa.ArrowInvalid:
        return False
    return True

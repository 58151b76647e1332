"""Pseudonymise personal data with format-preserving encryption. Spark SQL only, no shuffle.

Each value is validated, converted to digits, permuted by a Feistel network and rendered in its
original layout with recomputed check digits. Equal values get equal pseudonyms in every document,
regardless of spacing; distinct values never collide; and the key reverses the mapping. As it is a
permutation, a value can map to itself, but no more often than to any other value.

Adjacent numbers can be parsed in several ways. In each such *segment* of text, every candidate
match of every format is validated before overlaps are resolved by precedence. Rarely, a pseudonym
combines with a neighbour to form a new valid value, which would be decrypted instead. The segment
is then permuted again, up to 64 times, until it parses into the original spans (cycle walking;
Black and Rogaway, 2002). This is the only case where a value's pseudonym depends on its context.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    forall,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from wealthloom.llm.feistel import let, permute_prefix_preserving
from wealthloom.llm.personal_formats import (
    FORMATS,
    MAX_VALUE_LENGTH,
    Format,
    interleave,
)

# A value must not be part of a longer word or decimal number, though a time may follow a date.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?=T\d\d:)|(?![0-9A-Za-z]|\.\d))"

# Characters a value can contain besides its format's inner whitespace. A segment extends over both.
_VALUE_CHAR_CLASS = r"[\p{L}\p{M}\d._%+@()/:-]"

_SPANS_TYPE = "array<struct<precedence: int, start: int, end: int, kind: string>>"
_MAX_CYCLE_WALK_STEPS = 64


def pseudonymise(
    documents: DataFrame, key: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Pseudonymise ``text`` and add ``pseudonyms``: each ``kind`` and new ``value``, in order.

    Overlapping valid values are resolved by their order in ``formats``, then by leftmost position.
    All other text keeps its content and position, including numbers that fail validation. Each row
    is processed independently and in full. A null text stays null and has no pseudonyms, an empty
    table stays empty, and an existing ``pseudonyms`` column is replaced. A digest of ``key`` is
    part of the query plan, so plans and event logs need the same protection as the key.
    """
    return _Cipher(key, formats, inverse=False).apply(documents)


def depseudonymise(
    documents: DataFrame, key: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and formats."""
    return _Cipher(key, formats, inverse=True).apply(documents).drop("pseudonyms")


@dataclass(frozen=True)
class _Cipher:
    key: str
    formats: Sequence[Format]
    inverse: bool

    def apply(self, documents: DataFrame) -> DataFrame:
        """Apply the cipher to every matching segment of each document."""
        if not self.key:
            raise ValueError("the key must not be empty")
        any_format = "|".join(
            pattern for fmt in self.formats for pattern in fmt.patterns
        )
        blank = "|".join(fmt.inner_blank for fmt in self.formats)
        segment_regex = f"{_LEFT_BOUNDARY}(?=(?:{any_format}){_RIGHT_BOUNDARY})(?:{_VALUE_CHAR_CLASS}|{blank})++"
        # Prefilter: every format contains a digit or an at sign, and most texts have neither.
        may_match = col("text").rlike("[0-9@]")
        matches = when(may_match, regexp_extract_all("text", lit(segment_regex), 0))
        segments = transform(coalesce(matches, array()), self._walked)

        text = col("document.text")
        rewritten = interleave(split(text, segment_regex), col("found.text"))
        result = (
            col("document")
            .withField("text", when(size("found") > 0, rewritten).otherwise(text))
            .withField("pseudonyms", flatten(transform("found", _list_pseudonyms)))
        )
        # Use explode to stop the optimiser from inlining the search into each column that uses it.
        segments_df = documents.select(
            struct("*").alias("document"), explode(array(segments)).alias("found")
        )
        return segments_df.select(result.alias("document")).select("document.*")

    def _walked(self, segment: Column) -> Column:
        """Cycle-walk a segment until the permuted ``text`` parses into the original ``spans``."""

        def make_state(text: Column, spans: Column, is_done: bool) -> Column:
            done = lit(is_done).alias("is_done")
            return struct(text.alias("text"), spans.alias("spans"), done)

        def step(state: Column, _: Column) -> Column:
            def finish_or_permute(current_spans: Column) -> Column:
                spans = coalesce(state["spans"], current_spans)
                next_state = make_state(
                    self._replaced(state["text"], spans), spans, False
                )
                is_done = (current_spans == state["spans"]) | (size(spans) == 0)
                return when(is_done, make_state(state["text"], spans, True)).otherwise(
                    next_state
                )

            next_state = let(
                _drop_overlapping_spans(self._valid_spans(state["text"])),
                finish_or_permute,
            )
            return when(state["is_done"], state).otherwise(next_state)

        initial_state = make_state(segment, lit(None).cast(_SPANS_TYPE), False)
        return aggregate(
            sequence(lit(0), lit(_MAX_CYCLE_WALK_STEPS)), initial_state, step
        )

    def _valid_spans(self, text: Column) -> Column:
        """Return the spans of all valid values in the text, including overlapping ones."""
        patterns = [
            (fmt.name, pattern) for fmt in self.formats for pattern in fmt.patterns
        ]
        kinds = lit([kind for kind, _ in patterns])

        def extract_values(context: Column) -> Column:
            anchored = (
                f"^..{_LEFT_BOUNDARY}({pattern}){_RIGHT_BOUNDARY}"
                for _, pattern in patterns
            )
            return array(*(regexp_extract(context, pattern, 1) for pattern in anchored))

        def find_spans_at(start: Column, context: Column) -> Column:
            def to_span(value: Column, pattern_index: Column) -> Column:
                is_valid = self._by_kind(
                    kinds[pattern_index], lambda fmt: fmt.is_valid(value)
                )
                span = struct(
                    pattern_index, start, start + length(value), kinds[pattern_index]
                )
                return when(value != "", when(is_valid, span))

            return array_compact(transform(extract_values(context), to_span)).cast(
                _SPANS_TYPE
            )

        def start_after(character: Column, index: Column) -> Column:
            return when(~character.rlike("[0-9A-Za-z]"), index + 1)

        starts = array_compact(
            transform(split(concat(lit(" "), text), ""), start_after)
        )
        # For each start, capture two preceding characters and enough lookahead for any value.
        context_regex = lit(f"(?=(.[^0-9A-Za-z].{{0,{MAX_VALUE_LENGTH + 4}}}))")
        contexts = regexp_extract_all(concat(lit("  "), text), context_regex, 1)
        return flatten(zip_with(starts, contexts, find_spans_at))

    def _replaced(self, text: Column, spans: Column) -> Column:
        def replace_span(acc: Column, span: Column) -> Column:
            pseudonym = let(
                _value(acc, span), lambda value: self._pseudonym(value, span.kind)
            )
            return overlay(acc, pseudonym, span["start"])

        return aggregate(spans, text, replace_span)

    def _pseudonym(self, value: Column, kind: Column) -> Column:
        def parse(fmt: Format) -> Column:
            return struct(
                fmt.digits(value).alias("digits"),
                fmt.radices(value).alias("radices"),
                concat_ws(":", kind, fmt.tweak(value)).alias("tweak"),
                fmt.block(value).alias("block"),
            )

        def permute_digits(parsed: Column) -> Column:
            fields = (parsed[name] for name in ("digits", "radices", "tweak", "block"))
            return permute_prefix_preserving(*fields, self.key, self.inverse)

        return let(
            let(self._by_kind(kind, parse), permute_digits),
            lambda digits: self._by_kind(kind, lambda fmt: fmt.render(value, digits)),
        )

    def _by_kind(self, kind: Column, to_expr: Callable[[Format], Column]) -> Column:
        by_name = {fmt.name: fmt for fmt in self.formats}
        return coalesce(
            *(when(kind == name, to_expr(fmt)) for name, fmt in by_name.items())
        )


def _drop_overlapping_spans(spans: Column) -> Column:
    def add_if_disjoint(acc: Column, span: Column) -> Column:
        is_disjoint = forall(
            acc, lambda x: (x.end <= span.start) | (span.end <= x.start)
        )
        return when(is_disjoint, concat(acc, array(span))).otherwise(acc)

    return aggregate(sort_array(spans), array().cast(_SPANS_TYPE), add_if_disjoint)


def _list_pseudonyms(walked: Column) -> Column:
    def to_entry(span: Column) -> Column:
        return struct(
            span["kind"].alias("kind"), _value(walked["text"], span).alias("value")
        )

    return transform(
        array_sort(walked["spans"], lambda a, b: a.start - b.start), to_entry
    )


def _value(text: Column, span: Column) -> Column:
    return substr(text, span["start"], span["end"] - span["start"])

"""Chat template formatting with round-trip validation, using only built-in Spark functions.

The grammar is ``start (opener content closer)*``, where the marker pair identifies the role and the
content contains no markers. Each turn is rendered, parsed and compared with its source. Escaping
increases until the two match: first nothing is escaped, then markers, then also anything that looks
like an escape sequence. Ordinary text is therefore unchanged, and content cannot inject a turn.

Edge cases: a null text or role is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Any
role is allowed. Rows are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are
separate turns. Rows with a null ``conv_id`` form one conversation. Texts are never truncated, extra
columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    expr,
    forall,
    get,
    isnull,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
)

from deskferry.llm.expressions import let
from deskferry.operators.joins import lookup_join
from deskferry.operators.ordering import DistributedWindow, sum_preceding
from deskferry.scratch import materialize, materialize_with_metrics

# Escape sequences for the first character of a marker or of another escape. "&" must be unescaped last.
ESCAPES = {"<": "&lt;", "[": "&lsqb;", "&": "&amp;"}

MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}

# Any other role has its URL-encoded name embedded in the opener.
_NAMED_OPENER = r"\[ROLE=((?:[\w+.*-]|%[0-9A-F]{2})*+)\]"
_NAMED_CLOSER = "[/ROLE]"

# Offsets are tracked in both code points and bytes. Maps each column prefix to its SQL length function.
_LENGTH_FUNCTIONS = {"": "length", "byte_": "octet_length"}
# Approximate marker overhead per turn.
_TURN_BYTES = 16


def _escape_pattern_starts(text: Column, first_char: str, pattern: str) -> Column:
    """Escape ``first_char`` wherever it starts a match of ``pattern``."""
    return regexp_replace(
        text, f"(?={re.escape(first_char)})(?={pattern}).", ESCAPES[first_char]
    )


def unescape(content: Column) -> Column:
    for character, escape in ESCAPES.items():
        content = replace(content, lit(escape), lit(character))
    return content


def _map_lookup(key: Column, mapping: Mapping[str, str], default: Column) -> Column:
    return coalesce(
        try_element_at(create_map(*map(lit, chain(*mapping.items()))), key), default
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: the start marker, each role's opening and closing markers, and the role to train on."""

    start: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=MARKERS.copy)
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"<[^<>\[&]*>|\[[^\[\]<&]*\]", marker)
            for marker in self._literals()
        ):
            raise ValueError(
                "A marker must have the form <...> or [...], without a further bracket or ampersand."
            )

    def _literals(self) -> list[str]:
        return [self.start, *chain(*self.markers.values()), _NAMED_CLOSER]

    def _any_marker(self) -> str:
        return rf"(?=[<\[])(?:{'|'.join([*map(re.escape, self._literals()), _NAMED_OPENER])})"

    def _opener(self, role: Column) -> Column:
        openers = {name: opener for name, (opener, _) in self.markers.items()}
        return _map_lookup(
            role, openers, concat(lit("[ROLE="), url_encode(role), lit("]"))
        )

    def _closer(self, role: Column) -> Column:
        return _map_lookup(
            role,
            {name: closer for name, (_, closer) in self.markers.items()},
            lit(_NAMED_CLOSER),
        )

    def _role(self, opener: Column) -> Column:
        custom_role = when(
            opener.rlike(_NAMED_OPENER),
            try_url_decode(regexp_extract(opener, _NAMED_OPENER, 1)),
        )
        return _map_lookup(
            opener,
            {opener: name for name, (opener, _) in self.markers.items()},
            custom_role,
        )

    def _turns(self, tokens: Column) -> Column:
        """Parse turns from markers (``marks``) and the text around them (``gaps``). Gap ``i`` precedes marker ``i``."""
        markers, gaps = tokens["marks"], tokens["gaps"]

        def parse_turn(index: Column, role: Column) -> Column:
            is_closed = (get(markers, index + 1) == self._closer(role)) & (
                get(gaps, index + 2) == ""
            )
            turn = struct(
                role.alias("role"), unescape(get(gaps, index + 1)).alias("text")
            )
            return when(role.isNotNull() & is_closed, turn)

        slots = array_repeat(lit(0), shiftright(size(markers), 1))
        turns = transform(
            slots,
            lambda _, i: let(
                self._role(get(markers, 2 * i + 1)), lambda r: parse_turn(2 * i + 1, r)
            ),
        )
        has_valid_start = (
            (get(markers, 0) == self.start)
            & (get(gaps, 0) == "")
            & (get(gaps, 1) == "")
        )
        return let(
            turns,
            lambda parsed: when(
                has_valid_start & forall(parsed, lambda x: x.isNotNull()), parsed
            ),
        )

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs, or null if it is malformed."""
        markers = regexp_extract_all(formatted, lit(self._any_marker()), 0)
        return let(
            struct(
                markers.alias("marks"),
                split(formatted, self._any_marker()).alias("gaps"),
            ),
            self._turns,
        )

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn as an ``opener``, ``content`` and ``closer`` struct, with minimal escaping to round-trip."""

        def escape_markers(content: Column) -> Column:
            return _escape_pattern_starts(
                _escape_pattern_starts(content, "<", self._any_marker()),
                "[",
                self._any_marker(),
            )

        def render_at_level(level: Column) -> Column:
            amp_escaped = _escape_pattern_starts(text, "&", "|".join(ESCAPES.values()))
            content = when(level == 0, text).otherwise(
                escape_markers(when(level == 1, text).otherwise(amp_escaped))
            )
            parts = {
                "opener": self._opener(role),
                "content": content,
                "closer": self._closer(role),
            }
            return struct(*(part.alias(name) for name, part in parts.items()))

        def keep_if_round_trips(turn: Column) -> Column:
            parsed = self.parse(
                concat(lit(self.start), turn["opener"], turn["content"], turn["closer"])
            )
            return when(
                parsed == array(struct(role.alias("role"), text.alias("text"))), turn
            )

        return aggregate(
            lit([0, 1, 2]),
            lit(None).cast("struct<opener string, content string, closer string>"),
            lambda acc, level: coalesce(
                acc, let(render_at_level(level), keep_if_round_trips)
            ),
            lambda acc: coalesce(
                acc,
                raise_error(
                    "No escaping makes a turn parse; do roles share an opener?"
                ),
            ),
        )


def _render_turns(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each turn's ``opener``, ``content`` and ``closer``, and add its size in code points and in bytes."""
    rendered_df = turns_df.withColumn("text", template.render(col("role"), col("text")))
    size_exprs = (
        f"{length_fn}(concat(opener, content, closer)) AS {prefix}size"
        for prefix, length_fn in _LENGTH_FUNCTIONS.items()
    )
    return rendered_df.select("conv_id", "turn", "role", "text.*").selectExpr(
        "*", *size_exprs
    )


def _with_turn_offsets(
    turns_df: DataFrame, template: ChatTemplate, part_bytes: int
) -> DataFrame:
    """Render turns and add their offsets (``before``, ``byte_before``). Only oversized conversations need a range sort."""
    keyed_df = turns_df.withColumn("key", expr("coalesce(string(conv_id), '')"))
    sizes_df = keyed_df.groupBy("key").agg(
        expr(f"sum(octet_length(role) + octet_length(text) + {_TURN_BYTES}) AS bytes")
    )
    oversized_df, metrics = materialize_with_metrics(
        materialize, sizes_df.where(f"bytes > {part_bytes}"), conversations="count(1)"
    )
    sort_key = struct(isnull("turn"), "turn", "role", unescape(col("content")))

    def with_window_offsets(df: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy("conv_id")
            .orderBy(sort_key)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset_cols = {
            f"{prefix}before": coalesce(F.sum(f"{prefix}size").over(window), lit(0))
            for prefix in _LENGTH_FUNCTIONS
        }
        return _render_turns(df, template).withColumns(
            {**offset_cols, "is_whole": lit(True)}
        )

    if not metrics["conversations"]:
        return with_window_offsets(turns_df)
    joined_df = lookup_join(
        keyed_df.withColumn("salt", xxhash64("turn", "text")),
        "salt",
        {"key": oversized_df},
        "left",
    )
    large_df = materialize(
        _render_turns(joined_df.where("bytes IS NOT NULL"), template)
    ).withColumn("place", sort_key)
    offset_cols = {
        f"{prefix}before": sum_preceding(f"{prefix}size")
        for prefix in _LENGTH_FUNCTIONS
    }
    split_df = (
        DistributedWindow.of(large_df, ["conv_id"], ["place"])
        .with_columns(**offset_cols)
        .rows()
        .drop("place")
    )
    return with_window_offsets(joined_df.where("bytes IS NULL")).unionByName(
        split_df.withColumn("is_whole", lit(False))
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) as ``conv_id``, ``formatted`` and ``loss_mask``.

    The loss mask has one zero-based span for the content of each trained turn: ``start`` and
    ``length`` in code points, and ``byte_start`` and ``byte_length`` in bytes. Turns are rendered
    and validated map-side, then shuffled once.

    To keep each row small enough for one task, a conversation larger than ``part_bytes`` is split at
    turn boundaries and has ``is_whole`` set to false. Concatenating its rows in ``start`` or
    ``byte_start`` order gives exactly the text and mask that it would have as a single row.
    """
    sanitized_exprs = (
        f"make_valid_utf8(coalesce({name}, '')) AS {name}" for name in ("role", "text")
    )
    offsets_df = _with_turn_offsets(
        turns_df.selectExpr("conv_id", "turn", *sanitized_exprs), template, part_bytes
    )
    span_cols, start_cols = [], []
    for prefix, length_fn in _LENGTH_FUNCTIONS.items():
        start_length = call_function(length_fn, lit(template.start))
        span_cols.append(
            (start_length + expr(f"{prefix}before + {length_fn}(opener)")).alias(
                f"{prefix}start"
            )
        )
        span_cols.append(expr(f"bigint({length_fn}(content))").alias(f"{prefix}length"))
        start_cols.append(
            (
                F.min(f"{prefix}before")
                + start_length * (F.min("before") > 0).cast("int")
            ).alias(f"{prefix}start")
        )
    is_trained = col("role") == template.trained_role
    turn_text = concat("opener", "content", "closer")
    turn = struct(
        struct(*span_cols).alias("span"),
        is_trained.alias("trained"),
        turn_text.alias("whole"),
    )
    grouped = offsets_df.groupBy(
        "conv_id", "is_whole", expr(f"IF(is_whole, 0, byte_before DIV {part_bytes})")
    )
    return grouped.agg(
        *start_cols, sort_array(collect_list(turn)).alias("turns")
    ).select(
        "conv_id",
        "is_whole",
        "start",
        "byte_start",
        concat_ws("", when(col("start") == 0, template.start), "turns.whole").alias(
            "formatted"
        ),
        expr("filter(turns, turn -> turn.trained).span AS loss_mask"),
    )


def extract_masked_texts(
    formatted: Column, loss_mask: Column, byte_start: Column | int = 0
) -> Column:
    """Return the unescaped text of each loss mask span, in order. Pass ``byte_start`` for a split conversation."""

    def extract_span(data: Column, span: Column) -> Column:
        return unescape(
            substr(data, span["byte_start"] - byte_start + 1, span["byte_length"]).cast(
                "string"
            )
        )

    return let(
        formatted.cast("binary"),
        lambda data: transform(loss_mask, lambda span: extract_span(data, span)),
    )


def digest_formatted_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests of formatted conversations for comparison with their source.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over each role and text on separate
    lines), ``loss_chars`` and ``loss_sha256`` (over all text in the loss mask), and ``formatted_chars``. Spark
    cannot compute SHA-256 incrementally, so each of the two hashed texts of a split conversation must fit in a task.
    """
    prefixed_text = concat_ws("", when(col("start") > 0, template.start), "formatted")
    loss_text = array_join(
        extract_masked_texts(*map(col, ("formatted", "loss_mask", "byte_start"))), ""
    )
    parsed_df = formatted_df.withColumns(
        {"turns": template.parse(prefixed_text), "loss": loss_text}
    ).selectExpr(
        "conv_id",
        "is_whole",
        "start",
        "bigint(size(turns)) AS n_turns",
        r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '') AS said",
        "bigint(length(loss)) AS loss_chars",
        "loss",
        "bigint(length(formatted)) AS formatted_chars",
    )
    count_cols = ["n_turns", "loss_chars", "formatted_chars"]
    digest_sources = {"turns_sha256": "said", "loss_sha256": "loss"}
    split_df = parsed_df.where("NOT is_whole").unpivot(
        ["conv_id", "start", *count_cols], list(digest_sources.values()), "kind", "text"
    )
    digest = expr(
        "sha2(array_join(sort_array(collect_list(struct(start, text))).text, ''), 256) AS digest"
    )
    digests_df = split_df.groupBy("conv_id", "kind").agg(
        digest, *(F.sum(name).alias(name) for name in count_cols)
    )
    pivoted_df = digests_df.groupBy("conv_id", *count_cols).agg(
        *(
            expr(f"max(IF(kind = '{kind}', digest, NULL)) AS {name}")
            for name, kind in digest_sources.items()
        )
    )
    whole_df = parsed_df.where("is_whole").select(
        "conv_id", *count_cols, *(sha2(kind, 256) for kind in digest_sources.values())
    )
    return pivoted_df.union(whole_df).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        count_cols[-1],
    )

"""Formatting conversations as training windows that fit a token budget.

Prefix sums of the turns' tokens choose spans of whole turns. Every window after the first opens
with the system turn and a little history. The loss mask covers an assistant's text only in the
window where it is new, so each target is trained on once. Everything here is a built-in function.

A turn is written ``<|turn|>role<|text|>content<|end|>`` and a line break. Inside roles and texts,
whatever a tokenizer might take for a control string gets a backslash after its first character. So
does whatever already looks escaped, which makes escaping reversible.

A long conversation is never gathered: it is cut into segments by turn number, each of which borrows
its history from the one before. Conversations whose numbers have gaps, as timestamps do, are
numbered anew first.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from lanegauge.cluster import materialize
from lanegauge.functions.binding import let
from lanegauge.llm.corpus import sanitize_text
from lanegauge.scale.ranking import with_global_rank
from lanegauge.scale.skew import aggregate_for_skew_join, join_lookup

TURN_START = "<|turn|>"
TEXT_START = "<|text|>"
TURN_END = "<|end|>\n"

# The first character of <|...|>, <s>, <<SYS>>, [INST] or a closing form, however often escaped.
_CONTROL_TOKEN_PATTERN = r"(<(?=\\*+(?:\||/?s>|/?SYS>>))|\[(?=\\*+/?INST\]))"
_MARKER_TOKENS = 5


def estimate_tokens(text: Column) -> Column:
    """The usual rule of thumb: a token for every four bytes."""
    return ceil(octet_length(text) / 4)


@dataclass(frozen=True)
class WindowRules:
    """A window's budget, how much of it history may take, and how tokens are counted."""

    max_tokens: int = 1024
    history_turns: int = 4
    history_tokens: int = 512
    segment_turns: int = 256
    count_tokens: Callable[[Column], Column] = estimate_tokens


def format_windows(turns: DataFrame, rules: WindowRules = WindowRules()) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per window.

    Returns:
        ``conv_id``; ``position``, by which its windows sort; the formatted ``text``; ``n_tokens``;
        ``n_turns``, of which the first ``n_repeated`` were new in earlier windows; ``loss_spans``,
        in code points with the end excluded; and ``over_budget``, for a window whose one new turn
        does not fit beside the system turn. Such a turn is kept whole.

    The system turn is a conversation's first, if it has that role. A null text or role is empty.
    Rows sort by turn, nulls last, then by role and text, and repeated rows all stay. Rows without a
    ``conv_id`` form one conversation. Other columns are ignored; an empty table gives an empty one.
    """
    rows = turns.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    ).withColumn(
        "tokens",
        rules.count_tokens(escape_control_tokens(col("text"))).cast("long")
        + _MARKER_TOKENS,
    )
    rows = _renumber_turns(rows)
    segments = _build_segments(rows, rules).join(
        _replicate_system_turns(rows, rules), "segment", "left"
    )
    spans = segments.select(
        "*", posexplode(_split_into_spans(rules)).alias("number", "span")
    )
    return _render_windows(spans, rules)


def escape_control_tokens(text: Column) -> Column:
    """Defuse the control strings in a text."""
    return regexp_replace(text, _CONTROL_TOKEN_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape` exactly."""
    return regexp_replace(text, _CONTROL_TOKEN_PATTERN + r"\\", "$1")


def parse_turns(text: Column) -> Column:
    """Read a formatted window back as an array of its turns' ``role`` and ``text``."""

    def parse(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT_START, 1), lit(len(TURN_START) + 1))
        content = substring_index(turn, TEXT_START, -1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(array_remove(split(text, rf"\Q{TURN_END}\E"), ""), parse)


def extract_loss_texts(text: Column, spans: Column) -> Column:
    """The unescaped texts under a window's loss mask."""
    masked = transform(
        spans, lambda s: text.substr(s["start"] + 1, s["end"] - s["start"])
    )
    return transform(masked, unescape)


def _renumber_turns(rows: DataFrame) -> DataFrame:
    """Count from 0 the turns of each conversation that skips a number. Tied turns stay tied.

    Only the numbers are ranked, and by a range sort, which splits a long conversation.
    """
    keyed = rows.withColumn("chat", struct("conv_id"))
    keys = ["chat", "turn"]
    numbers = keyed.select(keys).distinct()
    skips = F.min("turn") + (count("*") - 1) < F.max("turn")
    gapped = materialize(
        numbers.groupBy("chat").agg(skips.alias("skips")).filter("skips")
    )
    if gapped.isEmpty():
        return rows
    ranked = with_global_rank(
        join_lookup(numbers, gapped, ["chat"], "left_semi"), keys, "rank"
    )
    firsts = aggregate_for_skew_join(ranked, "chat", F.min("rank").alias("first"))
    place = (col("rank") - col("first")).alias("place")
    placed = join_lookup(
        keyed, ranked.join(firsts, "chat").select(*keys, place), keys, "left"
    )
    return placed.withColumn("turn", coalesce("place", "turn")).select(rows.columns)


def _build_segments(rows: DataFrame, rules: WindowRules) -> DataFrame:
    """Each segment's ``turns`` in order, with the prefix sum ``through`` of their tokens.

    Segments go by turn number, so that they need no ranking of a whole conversation. Where tied
    numbers overfill one, it is cut again into parts.
    """
    size = rules.segment_turns
    offset = pmod("turn", lit(rules.segment_turns))
    is_lent = offset >= size - rules.history_turns
    copies = when(is_lent, array(lit(0), lit(1))).otherwise(array(lit(0)))
    dealt = rows.withColumn("borrowed", explode(copies)).withColumn(
        "segment", _segment_key(rules, col("borrowed"))
    )
    in_order = Window.partitionBy("segment").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own_before = greatest(F.sum(1 - col("borrowed")).over(so_far) - 1, lit(0))
    summed = dealt.withColumns(
        {"through": F.sum("tokens").over(so_far), "part": floor(own_before / size)}
    )
    turn = struct("through", "tokens", "turn", "role", "text")
    gathered = summed.groupBy("segment", "part").agg(
        sort_array(collect_list(turn)).alias("turns"),
        F.sum("borrowed").cast("int").alias("n_borrowed"),
    )
    return gathered.filter(col("n_borrowed") < F.size("turns"))


def _replicate_system_turns(rows: DataFrame, rules: WindowRules) -> DataFrame:
    """A copy of the ``system`` turn for each ``segment``, so that segments need not move again."""
    text = when(col("role") == "system", col("text")).alias("text")
    openings = rows.groupBy("conv_id").agg(
        F.min(struct("turn", "role", text, "tokens"))
    )
    systems = openings.toDF("opened", "system").filter(col("system.role") == "system")
    segments = rows.select(_segment_key(rules).alias("segment")).distinct()
    return segments.join(systems, col("segment.conv_id").eqNullSafe(col("opened")))


def _segment_key(rules: WindowRules, ahead: Column | int = 0) -> Column:
    """A turn's segment, or a later one. As a struct it joins even where ``conv_id`` is null."""
    turn = col("turn")
    size = lit(rules.segment_turns)
    number = call_function("div", turn, size) - (turn % size < 0).cast("long")
    return struct("conv_id", (number + ahead).alias("segment"))


def _has_system_turn() -> Column:
    """Whether a segment's first turn is the conversation's system turn."""
    first, system = col("turns")[0], col("system")
    same = [first[name] == system[name] for name in ("turn", "role", "text")]
    return ((col("part") == 0) & same[0] & same[1] & same[2]).eqNullSafe(True)


def _split_into_spans(rules: WindowRules) -> Column:
    """Cut a segment greedily into spans: turns from ``history``, new from ``first`` to ``end``."""
    turns = col("turns")
    room = rules.max_tokens - coalesce("system.tokens", lit(0))
    lowest = _has_system_turn().cast("int")

    def tokens(first: Column, last: Column) -> Column:
        return turns[last]["through"] - turns[first]["through"] + turns[first]["tokens"]

    def span_from(first: Column) -> Column:
        def fits(start: Column) -> Column:
            history = tokens(start, first) - turns[first]["tokens"]
            in_budget = (history <= rules.history_tokens) & (
                tokens(start, first) <= room
            )
            return in_budget & (start >= lowest)

        starts = sequence(greatest(first - rules.history_turns, lit(0)), first)
        history = coalesce(array_min(F.filter(starts, fits)), first)
        return struct(history.alias("history"), first.alias("first"))

    def take(spans: Column, turn: Column) -> Column:
        start = greatest(element_at(spans, -1)["history"], lowest)
        fits = (start == turn) | (tokens(start, turn) <= room)
        return when(fits, spans).otherwise(array_append(spans, span_from(turn)))

    def with_ends(spans: Column) -> Column:
        def close(span: Column, number: Column) -> Column:
            end = coalesce(get(spans, number + 1)["first"], F.size(turns))
            return span.withField("end", end)

        return transform(spans, close)

    first = col("n_borrowed")
    later = array_remove(sequence(first, F.size(turns) - 1), first)
    return aggregate(later, array(span_from(first)), take, with_ends)


def _render_windows(spans: DataFrame, rules: WindowRules) -> DataFrame:
    history, first, end = (col(f"span.{name}") for name in ("history", "first", "end"))
    adds_system = col("system").isNotNull() & ~(_has_system_turn() & (history == 0))

    def written(turn: Column) -> Column:
        head = concat(
            lit(TURN_START), escape_control_tokens(turn["role"]), lit(TEXT_START)
        )
        return struct(
            head.alias("head"),
            escape_control_tokens(turn["text"]).alias("body"),
            (turn["role"] == "assistant").alias("is_target"),
            turn["tokens"].alias("tokens"),
        )

    system = F.slice(array(written(col("system"))), 1, adds_system.cast("int"))
    windows = spans.select(
        "segment.conv_id",
        struct("segment.segment", "part", "number"),
        concat(
            system, transform(F.slice("turns", history + 1, end - history), written)
        ),
        first - history + adds_system.cast("int"),
    ).toDF("conv_id", "position", "turns", "n_repeated")
    pieces = transform("turns", lambda t: concat(t["head"], t["body"], lit(TURN_END)))
    n_tokens = aggregate(
        "turns", lit(0).cast("long"), lambda total, t: total + t["tokens"]
    )
    return windows.select(
        *["conv_id", "position"],
        array_join(pieces, "").alias("text"),
        n_tokens.alias("n_tokens"),
        F.size("turns").alias("n_turns"),
        "n_repeated",
        _loss_spans(col("turns"), col("n_repeated")).alias("loss_spans"),
        (n_tokens > rules.max_tokens).alias("over_budget"),
    )


def _loss_spans(turns: Column, n_repeated: Column) -> Column:
    def extend(ends: Column, turn: Column) -> Column:
        length = F.length(turn["head"]) + F.length(turn["body"]) + len(TURN_END)
        return array_append(ends, element_at(ends, -1) + length)

    def spans(ends: Column) -> Column:
        def span(turn: Column, place: Column) -> Column:
            end = ends[place + 1] - len(TURN_END)
            body = struct(
                (end - F.length(turn["body"])).alias("start"), end.alias("end")
            )
            return when(turn["is_target"] & (place >= n_repeated), body)

        return array_compact(transform(turns, span))

    return let(aggregate(turns, array(lit(0)), extend), spans)

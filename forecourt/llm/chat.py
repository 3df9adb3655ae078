r"""Formatting conversations of typed content parts for training, in built-in functions.

A turn is written as `<turn>role<says>content</turn>` and a line break. The content has one part per line: text as it
is, and <image>, <audio> or <document> where a model will splice in an attachment. Where a text or role itself holds one
of these control strings, a backslash is put after its `<`, as in `<\/turn>`; one that already has backslashes there
gets one more, so that the escape can be undone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from forecourt.llm.expressions import (
    extract_span_texts,
    let,
    null_to_empty,
    record,
    prefix_scan,
    total,
)
from forecourt.llm.frames import KeyedRows

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENT_TYPES = ("image", "audio", "document")

# A block is crowded when it has more than this many rows for each of its turn numbers.
ROWS_PER_TURN = 4

TURN_START = "<turn>"
CONTENT_START = "<says>"
TURN_END = "</turn>\n"
PART_SEPARATOR = "\n"
_BEFORE_CONTROL_NAME = rf"(?=\\*+/?(?:turn|says|{'|'.join(ATTACHMENT_TYPES)})>)"


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_BEFORE_CONTROL_NAME}", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_BEFORE_CONTROL_NAME}", "<")


def text_parts(text: Column | str) -> Column:
    """The content of a turn that is plain text."""
    part = record(
        type="text",
        text=null_to_empty(text),
        uri=None,
        width=None,
        height=None,
        seconds=None,
        pages=None,
    )
    return array(part.cast(PART_SCHEMA))


def _make_segment(
    body: Column | str,
    kind: str = "markup",
    uri: Column | None = None,
    tokens: Column | int = 0,
) -> Column:
    return record(
        body=body,
        type=kind,
        uri=lit(uri).cast("string"),
        tokens=lit(tokens).cast("long"),
    )


@dataclass(frozen=True)
class PartVisitor:
    """Turns a part into what stands for it in the text, and counts the tokens that an attachment expands to.

    Set the rates, or override a `visit_` method, to match a model's encoders. A measure that is missing or not positive
    counts as one patch, second or page. A part of unknown or null type is taken as its text.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        attached = [
            when(part["type"] == kind, getattr(self, f"visit_{kind}")(part))
            for kind in ATTACHMENT_TYPES
        ]
        return coalesce(*attached, self.visit_text(part))

    def visit_text(self, part: Column) -> Column:
        return _make_segment(escape(null_to_empty(part["text"])), "text")

    def visit_image(self, part: Column) -> Column:
        across, down = (
            ceil(_positive_or_one(part[side]) / self.patch_pixels)
            for side in ("width", "height")
        )
        return self.placeholder("image", part, across * down)

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            "audio",
            part,
            ceil(_positive_or_one(part["seconds"]) * self.tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document",
            part,
            _positive_or_one(part["pages"]).cast("long") * self.tokens_per_page,
        )

    def placeholder(self, kind: str, part: Column, tokens: Column) -> Column:
        return _make_segment(f"<{kind}>", kind, part["uri"], tokens)


def _positive_or_one(value: Column) -> Column:
    return when((value > 0) & (value < float("inf")), value).otherwise(1)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    *,
    learned_role: str = "assistant",
    turns_per_block: int = 64,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts`, an array of PART. Other columns are ignored.

    So that no conversation has to fit into one task, the result has a row for each `block` of `turns_per_block` turn
    numbers. A block that is crowded by repeated or missing numbers is never gathered, and gives a row for each turn. A
    conversation is its rows in order of `block` and `place`; most have only one. A row has:

    place: null, except in a crowded block, where it sorts the turns.
    formatted: its text.
    loss_spans: the `start` and `end`, in code points of that text, of each text part that `learned_role` says.
    attachments: for each placeholder in order, its `type`, `uri`, expanded `tokens`, `start` and `end`.
    attachment_tokens: the sum of those tokens.

    A null role or text is empty, and null or no parts make an empty turn. Turns without a number form a last block,
    numbered null, and rows without a `conv_id` form one conversation. Turns with the same number are ordered by role
    and then content, and repeated rows are all kept. No text is shortened. An empty table gives no rows.
    """
    visited = transform(coalesce("parts", array()), visitor.visit)
    numbered = turns.select(
        "conv_id",
        expr(f"turn div {turns_per_block:d}").alias("block"),
        record(turn=col("turn"), role=null_to_empty("role"), parts=visited).alias(
            "turn"
        ),
    )
    blocks = _group_turns_into_blocks(numbered, ROWS_PER_TURN * turns_per_block)
    pieces = flatten(
        transform("turns", lambda turn: _build_turn_segments(turn, learned_role))
    )
    attachments = F.filter(
        "pieces", lambda piece: piece["type"].isin(*ATTACHMENT_TYPES)
    )
    return blocks.withColumn("pieces", let(pieces, _with_offsets)).select(
        "conv_id",
        "block",
        "place",
        array_join("pieces.body", "").alias("formatted"),
        _select_struct_fields(
            F.filter("pieces", lambda piece: piece["learned"]), "start", "end"
        ).alias("loss_spans"),
        _select_struct_fields(
            attachments, "type", "uri", "tokens", "start", "end"
        ).alias("attachments"),
        total(col("pieces.tokens")).alias("attachment_tokens"),
    )


def _group_turns_into_blocks(numbered: DataFrame, max_rows: int) -> DataFrame:
    """The `turns` of each block in order. Those of a block with more than `max_rows` stay apart, where they lie."""
    key = xxhash64(isnull("conv_id"), "conv_id", "block")
    crowded = KeyedRows.store(
        numbered.groupBy(key.alias("key")).count().filter(col("count") > max_rows)
    )
    gathered = (
        (crowded.others(numbered, key) if crowded.size else numbered)
        .groupBy("conv_id", "block")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn("place", lit(None).cast(numbered.schema["turn"].dataType))
    )
    if not crowded.size:
        return gathered
    return gathered.union(
        crowded.matching(numbered, key).select(
            "conv_id", "block", array("turn"), "turn"
        )
    )


def _build_turn_segments(turn: Column, learned_role: str) -> Column:
    head = _make_segment(
        concat(lit(TURN_START), escape(turn["role"]), lit(CONTENT_START))
    )
    lines = transform(
        turn["parts"],
        lambda part, i: when(i == 0, array(part)).otherwise(
            array(_make_segment(PART_SEPARATOR), part)
        ),
    )
    return transform(
        concat(array(head), flatten(lines), array(_make_segment(TURN_END))),
        lambda piece: piece.withField(
            "learned", (piece["type"] == "text") & (turn["role"] == learned_role)
        ),
    )


def _with_offsets(pieces: Column) -> Column:
    ends = prefix_scan(transform(pieces, lambda piece: length(piece["body"])))
    return zip_with(
        pieces,
        ends,
        lambda piece, end: piece.withField(
            "start", end - length(piece["body"])
        ).withField("end", end),
    )


def _select_struct_fields(structs: Column, *names: str) -> Column:
    return transform(
        structs, lambda struct: record(**{name: struct[name] for name in names})
    )


def parse_turns(formatted: Column) -> Column:
    """The `role` and `text` of each turn in a formatted text, with escapes undone and placeholders left in place."""

    def read(halves: Column) -> Column:
        return record(
            role=unescape(substr(halves[0], lit(len(TURN_START) + 1))),
            text=unescape(halves[1]),
        )

    written = array_remove(split(formatted, TURN_END), "")
    return transform(written, lambda turn: let(split(turn, CONTENT_START), read))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, with escapes undone."""
    return array_join(
        transform(extract_span_texts(formatted, loss_spans), unescape), ""
    )

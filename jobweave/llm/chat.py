"""Format conversations for training using only native Spark expressions.

A turn consists of a role and a list of typed parts: text, image, audio or document. A visitor
flattens the parts into one string, with a placeholder for each attachment:

    <|im_start|>user
    What is this? <|image|><|im_end|>

Every special token begins with `<|`. Text is escaped by inserting a backslash after each `<` that
precedes `|` or a backslash, or ends the part. This prevents special token injection and can be
reversed by removing one backslash after each `<`.
"""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    inline,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from jobweave.llm.expressions import (
    let,
    named_struct,
    exclusive_scan,
    span,
    extract_spans,
    sanitize_text,
)
from jobweave.operators.joins import lookup
from jobweave.operators.ranking import with_rank
from jobweave.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SEGMENT_TURNS = 4096

_LINE_BREAK_IN_ROLE = "<|newline|>"
_PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "long",
    "height": "long",
    "seconds": "double",
    "pages": "long",
}
PART_TYPE = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _PART_FIELDS.items())}>"
)


def part(part_type: str, **fields: Column) -> Column:
    """Build a content part with schema PART_TYPE. Omitted fields are null."""
    values = fields | {"type": lit(part_type)}
    return named_struct(
        **{name: lit(values.get(name)).cast(t) for name, t in _PART_FIELDS.items()}
    )


@dataclass(frozen=True)
class PartVisitor:
    """Renders each content part as an output piece. Override methods to support other models.

    The fields determine how many tokens the model expands each placeholder into. Attachments with
    missing or invalid size metadata count as `unmeasured_tokens`.
    """

    image_patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    document_tokens_per_page: int = 256
    unmeasured_tokens: int = 1

    def visit(self, content: Column) -> Column:
        """Dispatch on part type.

        A null part or type is treated as text, and an unknown type as a generic attachment.
        """
        part_type = coalesce(content["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(content))
            .when(part_type == "image", self.visit_image(content))
            .when(part_type == "audio", self.visit_audio(content))
            .when(part_type == "document", self.visit_document(content))
            .otherwise(self.attachment(content, "attachment", lit(None)))
        )

    def visit_text(self, content: Column) -> Column:
        text = make_valid_utf8(coalesce(content["text"], lit("")))
        return _piece(escape(text), is_text=True)

    def visit_image(self, content: Column) -> Column:
        n_cols, n_rows = (
            ceil(content[x] / self.image_patch_pixels) for x in ("width", "height")
        )
        return self.attachment(
            content, "image", when(n_cols > 0, n_cols.cast("double") * n_rows)
        )

    def visit_audio(self, content: Column) -> Column:
        return self.attachment(
            content, "audio", content["seconds"] * self.audio_tokens_per_second
        )

    def visit_document(self, content: Column) -> Column:
        n_tokens = content["pages"].cast("double") * self.document_tokens_per_page
        return self.attachment(content, "document", n_tokens)

    def attachment(self, content: Column, placeholder: str, n_tokens: Column) -> Column:
        is_valid = (n_tokens > 0) & (n_tokens < 2**31)
        token_count = when(is_valid, ceil(n_tokens)).otherwise(self.unmeasured_tokens)
        metadata = named_struct(
            type=content["type"], uri=content["uri"], tokens=token_count
        )
        return _piece(lit(f"<|{placeholder}|>"), attachment=metadata)


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`) into conversations for training.

    Content comes from `parts`, or from the `text` column by default. The output has exactly these
    columns:

    - `conv_id`, `segment` and `is_whole`. Conversations longer than `segment_turns` are split into
      segments of that many turns, regardless of turn numbering, so that a long conversation does
      not have to fit in a single task.
    - `formatted` and its turn count, `n_turns`.
    - `loss_spans`: code point spans of the text from `trained_role`, excluding special tokens.
    - `attachments` in order (`type`, `uri`, `tokens`, `start`, `end`), and `attachment_tokens`.

    Turns are sorted by number (nulls last), then by role and content. Duplicates are preserved. A
    null role, text or list of parts is treated as empty. Rows with a null `conv_id` form one
    conversation, and empty input produces no rows.
    """
    parts = array(part("text", text=col("text"))) if parts is None else parts
    parts = coalesce(parts, array().cast(f"array<{PART_TYPE}>"))
    turn = named_struct(
        unnumbered=col("turn").isNull(),
        number=col("turn"),
        role=sanitize_text("role"),
        content=transform(parts, lambda content: visitor.visit(content)),
    )
    segments = (
        _with_segments(turns.select("conv_id", turn.alias("visited")), segment_turns)
        .groupBy("conv_id", "segment", "is_whole")
        .agg(count("*").alias("n_turns"), collect_list("visited").alias("turns"))
    )
    pieces = flatten(
        transform(sort_array("turns"), lambda t: _add_turn_delimiters(t, trained_role))
    )
    return segments.select("*", inline(array(let(pieces, _assemble_pieces)))).drop(
        "turns"
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted string into turns (`role`, `text`), preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text = substr(turn, length(role) + 2)
        role = replace(role, lit(TURN_START))
        role = replace(role, lit(_LINE_BREAK_IN_ROLE), lit("\n"))
        return named_struct(role=unescape(role), text=unescape(text))

    turns = split(formatted, TURN_END.replace("|", r"\|"))
    return transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, joined without separators and unescaped."""
    return unescape(array_join(extract_spans(formatted, loss_spans), ""))


def _with_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Add `segment` and `is_whole`, ranking turns only for conversations that must be split."""
    turn_counts = turns.groupBy("conv_id").count()
    oversized_ids = materialize(
        turn_counts.filter(col("count") > segment_turns).select("conv_id")
    )
    unsplit_df = lookup(turns, oversized_ids, "conv_id", "anti", nulls_match=True)
    unsplit_df = unsplit_df.withColumns(
        {"segment": lit(0).cast("long"), "is_whole": lit(True)}
    )
    if oversized_ids.isEmpty():
        return unsplit_df

    split_df = lookup(turns, oversized_ids, "conv_id", "semi", nulls_match=True)
    # The tiebreaker spreads duplicate turns across tasks. Materialize it to keep retries stable.
    split_df = materialize(split_df.withColumn("serial", monotonically_increasing_id()))
    split_df = with_rank(split_df, ["conv_id"], ["visited", "serial"]).withColumns(
        {"segment": floor((col("rank") - 1) / segment_turns), "is_whole": lit(False)}
    )
    return unsplit_df.union(split_df.select(unsplit_df.columns))


def _piece(
    text: Column, is_text: bool = False, attachment: Column | None = None
) -> Column:
    attachment = lit(attachment).cast("struct<type: string, uri: string, tokens: long>")
    return named_struct(text=text, trained=lit(is_text), attachment=attachment)


def _add_turn_delimiters(turn: Column, trained_role: str) -> Column:
    role = replace(escape(turn["role"]), lit("\n"), lit(_LINE_BREAK_IN_ROLE))
    content = transform(
        turn["content"],
        lambda piece: piece.withField(
            "trained", piece["trained"] & (turn["role"] == trained_role)
        ),
    )
    header = _piece(concat(lit(TURN_START), role, lit("\n")))
    return concat(array(header), content, array(_piece(lit(TURN_END))))


def _assemble_pieces(pieces: Column) -> Column:
    def add_span(piece: Column, start: Column) -> Column:
        return piece.withField("span", span(start, start + length(piece["text"])))

    def build_attachment(piece: Column) -> Column:
        start = piece["span"]["start"]
        end = piece["span"]["end"]
        return piece["attachment"].withField("start", start).withField("end", end)

    def assemble(with_spans: Column) -> Column:
        attachment_pieces = F.filter(
            with_spans, lambda piece: piece["attachment"].isNotNull()
        )
        n_tokens = attachment_pieces["attachment"]["tokens"]
        return named_struct(
            formatted=array_join(pieces["text"], ""),
            loss_spans=F.filter(with_spans, lambda p: p["trained"] & (p["text"] != ""))[
                "span"
            ],
            attachments=transform(attachment_pieces, build_attachment),
            attachment_tokens=aggregate(
                n_tokens, lit(0).cast("long"), lambda acc, x: acc + x
            ),
        )

    starts = exclusive_scan(
        transform(pieces["text"], lambda text: length(text)), operator.add
    )
    return let(zip_with(pieces, starts, add_span), assemble)

"""Format conversations of text, image, audio and document parts as training text."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

TURNS_PER_SEGMENT = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``begin_turn``, its role, ``begin_content``, its parts and ``end_turn``.

    These delimiters, the placeholders and the ``reserved`` strings of other chat formats are
    control strings. When one occurs in text, it is escaped with a backslash after its first
    character, as is anything that already looks escaped. Escaping is reversible and leaves all
    other text unchanged.
    """

    begin_turn: str = "<|turn|>"
    begin_content: str = "<|content|>"
    end_turn: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        forbidden_chars = {control[:1] for control in self.controls} | {"\\", "\n"}
        for control in self.controls:
            if (
                len(control) < 2
                or control[0] in "\\\n"
                or forbidden_chars & set(control[1:])
            ):
                raise ValueError(
                    f"{control!r} could overlap another control string or its escape"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        delimiters = (self.begin_turn, self.begin_content, self.end_turn)
        return (*delimiters, self.image, self.audio, self.document, *self.reserved)

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._first_characters(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._first_characters() + r"\\", "$1")

    def _first_characters(self) -> str:
        patterns = (
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"({'|'.join(patterns)})"


@dataclass(frozen=True)
class PartVisitor:
    """Renders a typed part as text and estimates the number of tokens it expands to.

    An image costs one token per patch. A missing size, duration or page count defaults to one
    patch, second or page. Text tokens are estimated from the byte length. A part of unknown or null
    type is treated as a document if it has a ``uri`` and as text otherwise. Override a method to
    customize token counting.
    """

    template: ChatTemplate = ChatTemplate()
    bytes_per_token: float = 4
    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        kind = part["type"]
        return (
            when(kind == "text", self.text(part))
            .when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .when((kind == "document") | part["uri"].isNotNull(), self.document(part))
            .otherwise(self.text(part))
        )

    def text(self, part: Column) -> Column:
        text = coalesce(part["text"], lit(""))
        n_tokens = octet_length(text) / self.bytes_per_token
        return _make_piece("text", self.template.escape(text), n_tokens)

    def image(self, part: Column) -> Column:
        patches_x, patches_y = (
            ceil(_positive_or_one(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return _make_piece(
            "image", lit(self.template.image), patches_x * patches_y, part["uri"]
        )

    def audio(self, part: Column) -> Column:
        n_tokens = _positive_or_one(part["seconds"]) * self.tokens_per_second
        return _make_piece("audio", lit(self.template.audio), n_tokens, part["uri"])

    def document(self, part: Column) -> Column:
        n_tokens = _positive_or_one(part["pages"]) * self.tokens_per_page
        return _make_piece(
            "document", lit(self.template.document), n_tokens, part["uri"]
        )


def text_to_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    values = {"type": lit("text"), "text": text}
    fields = (
        values.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return array(struct(*fields))


def segment_number(turns_per_segment: int = TURNS_PER_SEGMENT) -> Column:
    """Return the index of the conversation segment that contains the row's ``turn``."""
    return floor(_turn_number() / turns_per_segment)


def format_chats(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (structs of ``PART_FIELDS``).

    Conversations are split into segments by turn number, so that a very long one is spread across
    tasks. Concatenating the texts in ``segment`` order gives the full conversation. The output has
    one row per segment: ``conv_id``, ``segment``, ``text``, ``n_turns``, ``n_tokens`` with all
    placeholders expanded, ``loss_spans`` over the text parts of ``loss_roles``, and ``attachments``
    with each placeholder's span, ``kind``, ``uri`` and ``tokens``. Spans have a ``start`` and an
    exclusive ``end`` in code points. Parts are joined with newlines.

    Null turn numbers sort last, ties are broken by role and parts, and duplicate rows are kept as
    repeated turns. A null role, text or parts array is treated as empty, null parts are skipped,
    and null ids form one conversation. Text is never truncated, other columns are ignored, and
    empty input produces no rows.
    """
    normalized_df = turns_df.select(
        "conv_id",
        segment_number(turns_per_segment).alias("segment"),
        _turn_number().alias("turn"),
        coalesce("role", lit("")).alias("role"),
        coalesce(array_compact("parts"), array()).alias("parts"),
    )
    segment_window = Window.partitionBy("conv_id", "segment")
    ranked_df = normalized_df.withColumn(
        "rank", row_number().over(segment_window.orderBy("turn", "role", "parts"))
    )
    exploded_pieces = posexplode(_pieces(col("role"), col("parts"), visitor))
    pieces_df = ranked_df.select("conv_id", "segment", "rank", "role", exploded_pieces)
    end_offset = F.sum(length("col.text")).over(segment_window.orderBy("rank", "pos"))
    offsets_df = pieces_df.select("*", "col.*", end_offset.alias("end"))

    def collect_sorted_spans(condition: Column, *fields: str) -> Column:
        span = struct((col("end") - length("text")).alias("start"), "end", *fields)
        return sort_array(collect_list(when(condition, span)))

    kind = col("kind")
    return offsets_df.groupBy("conv_id", "segment").agg(
        concat_ws("", collect_sorted_spans(lit(True), "text")["text"]).alias("text"),
        F.max("rank").cast("long").alias("n_turns"),
        F.sum("tokens").alias("n_tokens"),
        collect_sorted_spans((kind == "text") & col("role").isin(*loss_roles)).alias(
            "loss_spans"
        ),
        collect_sorted_spans(~kind.isin("text", "mark"), "kind", "uri", "tokens").alias(
            "attachments"
        ),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn_text: Column) -> Column:
        body = substring_index(turn_text, template.begin_turn, -1)
        role, content = (
            substring_index(body, template.begin_content, n) for n in (1, -1)
        )
        return struct(
            template.unescape(role).alias("role"),
            template.unescape(content).alias("text"),
        )

    return transform(
        array_remove(split(text, re.escape(template.end_turn)), ""), parse_turn
    )


def extract_loss_text(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            substring(text, span["start"] + 1, span["end"] - span["start"])
        )

    return concat_ws("", transform(spans, extract_span))


def _turn_number() -> Column:
    return coalesce(col("turn").cast("long"), lit(2**63 - 1))


def _pieces(role: Column, parts: Column, visitor: PartVisitor) -> Column:
    template = visitor.template
    header = [
        lit(template.begin_turn),
        template.escape(role),
        lit(template.begin_content),
    ]
    newline = _make_piece("mark", lit("\n"), lit(1))
    interleaved = flatten(
        transform(parts, lambda part: array(newline, visitor.visit(part)))
    )
    return concat(
        array(_make_piece("mark", concat(*header), lit(len(header)))),
        F.slice(interleaved, 2, 2 * size(parts)),
        array(_make_piece("mark", lit(template.end_turn), lit(1))),
    )


def _make_piece(
    kind: str, text: Column, n_tokens: Column, uri: Column | None = None
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        text.alias("text"),
        ceil(n_tokens).cast("long").alias("tokens"),
        lit(uri).cast("string").alias("uri"),
    )


def _positive_or_one(value: Column) -> Column:
    return when((value > 0) & (value < 2**31), value.cast("double")).otherwise(1.0)

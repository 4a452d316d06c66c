r"""Render conversations with text, images, audio and documents as training text, using only DataFrame functions.

Each turn is rendered as ``<|turn|>ROLE<|says|>CONTENT<|end|>`` followed by a newline. The content has one part per
line: text is included inline, and each attachment becomes a numbered placeholder such as ``<|image_1|>``.

Control strings in the input are escaped to prevent marker injection. A backslash is inserted after the first
character, even if there are backslashes there already: ``</s>`` becomes ``<\/s>``. The escaping is fully reversible
and leaves all other text unchanged.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.expressions import bound, exclusive_scan, with_substrings

PARTS_TYPE = "array<struct<type string, text string, uri string, width int, height int, seconds double, pages int>>"
SEGMENT_TURNS = 1024

TURN_START = "<|turn|>"
CONTENT_START = "<|says|>"
TURN_END = "<|end|>\n"

# This template's marker prefix, plus markers from other templates that tokenizers treat as special tokens.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")


@dataclass(frozen=True)
class PartVisitor:
    """Converts each typed part to an output piece. The fields configure how many tokens an attachment expands to.

    Override a ``visit_`` method for a model that counts tokens differently. A missing size defaults to one tile, second
    or page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's ``type``. A part with a null or unknown type is treated as text."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _make_piece(
            "text", escape_control_strings(F.coalesce(part["text"], F.lit("")))
        )

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_or_one(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return _make_piece(
            "image", part["uri"], tiles_x * tiles_y * self.tokens_per_tile
        )

    def visit_audio(self, part: Column) -> Column:
        return _make_piece(
            "audio", part["uri"], _ceil_or_one(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return _make_piece(
            "document", part["uri"], _ceil_or_one(part["pages"]) * self.tokens_per_page
        )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role`` and either ``parts`` (a `PARTS_TYPE`) or plain ``text``.

    Returns one row per conversation and range of `turns_per_segment` turn numbers, so very long conversations are
    distributed across tasks. Concatenating the texts in ``segment`` order gives the full conversation. The other
    columns are:

    - ``text``: the rendered turns;
    - ``loss_spans``: the ``start`` and exclusive ``end``, in code points, of each text part from `trained_role`;
    - ``attachments``: the ``number, type, uri, tokens`` and placeholder ``start`` of each attachment, in order;
    - ``attachment_tokens``: the total number of tokens that the placeholders expand to.

    A null role, text or parts array is treated as empty. Turns without a number come last, in a null segment, and ties
    are broken by role and content. Duplicate rows are kept as separate turns, rows with a null ``conv_id`` form one
    conversation, and other columns are ignored.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    turn = F.col("turn").cast("long")
    if dict(turns.dtypes).get("parts", "").startswith("array<struct"):
        content = F.coalesce(
            F.transform("parts", lambda part: visitor.visit(part)), F.array()
        )
    else:
        content = F.array(visitor.visit_text(F.struct("text")))
    message = F.struct(
        turn.isNull().alias("unnumbered"),
        turn.alias("turn"),
        role.alias("role"),
        content.alias("content"),
    )
    segments = turns.groupBy(
        "conv_id", F.floor(turn / turns_per_segment).alias("segment")
    ).agg(F.sort_array(F.collect_list(message)).alias("turns"))
    pieces = F.flatten(
        F.transform("turns", lambda t: _build_turn_pieces(t, trained_role))
    )
    return segments.select(
        "conv_id",
        "segment",
        F.inline(F.array(bound(bound(pieces, _add_piece_layout), _render_pieces))),
    )


def parse_turns(text: Column) -> Column:
    """Parse a rendered conversation into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, content = (
            unescape_control_strings(F.substring_index(turn, CONTENT_START, side))
            for side in (1, -1)
        )
        return F.struct(role.alias("role"), content.alias("text"))

    return F.transform(
        F.regexp_extract_all(
            text, F.lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"), 1
        ),
        parse_turn,
    )


def extract_trained_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss span."""
    return with_substrings(
        text,
        lambda substring: F.transform(
            loss_spans,
            lambda span: unescape_control_strings(
                substring(span["start"], span["end"])
            ),
        ),
    )


def escape_control_strings(text: Column) -> Column:
    """Escape each control string by inserting a backslash after its first character."""
    return F.regexp_replace(text, _control_string_start_pattern(), r"$0\\")


def unescape_control_strings(text: Column) -> Column:
    """Reverse `escape_control_strings`."""
    return F.regexp_replace(text, rf"\\(?<={_control_string_start_pattern()}\\)", "")


def _control_string_start_pattern() -> str:
    """Build a regex that matches the first character of a control string, escaped or not.

    It starts with a character class, so the alternatives are only tried where one of them can match.
    """
    first_chars = "".join(
        dict.fromkeys(re.escape(control[0]) for control in CONTROL_STRINGS)
    )
    lookarounds = "|".join(
        rf"(?<=\Q{control[0]}\E)(?=\\*+\Q{control[1:]}\E)"
        for control in CONTROL_STRINGS
    )
    return f"[{first_chars}](?:{lookarounds})"


def _ceil_or_one(size: Column) -> Column:
    return F.when(size.between(1, 2**31), F.ceil(size)).otherwise(1)


def _make_piece(piece_type: str, value: Column, tokens: Column | None = None) -> Column:
    tokens = F.lit(tokens).cast("long").alias("tokens")
    return F.struct(
        F.lit(piece_type).alias("type"),
        value.alias("value"),
        tokens,
        F.lit(False).alias("trained"),
    )


def _build_turn_pieces(turn: Column, trained_role: str) -> Column:
    def build_line(piece: Column, index: Column) -> Column:
        is_trained = (piece["type"] == "text") & (turn["role"] == trained_role)
        return F.array(
            _make_piece("marker", F.when(index > 0, "\n").otherwise("")),
            piece.withField("trained", is_trained),
        )

    header = _make_piece(
        "marker",
        F.concat(
            F.lit(TURN_START),
            escape_control_strings(turn["role"]),
            F.lit(CONTENT_START),
        ),
    )
    content = F.flatten(F.transform(turn["content"], build_line))
    return F.concat(
        F.array(header), content, F.array(_make_piece("marker", F.lit(TURN_END)))
    )


def _add_piece_layout(pieces: Column) -> Column:
    """Add the rendered text (``shown``), ``start`` offset and attachment ``number`` to each piece."""

    def add_rendered_text(piece: Column, prior_attachments: Column) -> Column:
        number = prior_attachments + 1
        placeholder = F.format_string("<|%s_%d|>", piece["type"], number)
        rendered_text = F.when(piece["tokens"].isNull(), piece["value"]).otherwise(
            placeholder
        )
        return piece.withField("number", number).withField("shown", rendered_text)

    def add_offsets(rendered_pieces: Column) -> Column:
        starts = exclusive_scan(
            F.transform(rendered_pieces, lambda piece: F.length(piece["shown"]))
        )
        return F.zip_with(
            rendered_pieces,
            starts,
            lambda piece, start: piece.withField("start", start),
        )

    attachments_before = exclusive_scan(
        F.transform(pieces, lambda piece: piece["tokens"].isNotNull().cast("int"))
    )
    return bound(F.zip_with(pieces, attachments_before, add_rendered_text), add_offsets)


def _render_pieces(pieces: Column) -> Column:
    def to_span(piece: Column) -> Column:
        return F.struct(
            piece["start"].alias("start"),
            (piece["start"] + F.length(piece["shown"])).alias("end"),
        )

    def to_attachment(piece: Column) -> Column:
        fields = {
            "number": "number",
            "type": "type",
            "uri": "value",
            "tokens": "tokens",
            "start": "start",
        }
        return F.struct(*(piece[source].alias(name) for name, source in fields.items()))

    attachments = F.filter(pieces, lambda piece: piece["tokens"].isNotNull())
    total_tokens = F.aggregate(
        attachments, F.lit(0).cast("long"), lambda acc, piece: acc + piece["tokens"]
    )
    return F.struct(
        F.array_join(pieces["shown"], "").alias("text"),
        F.transform(F.filter(pieces, lambda piece: piece["trained"]), to_span).alias(
            "loss_spans"
        ),
        F.transform(attachments, to_attachment).alias("attachments"),
        total_tokens.alias("attachment_tokens"),
    )

"""Chats with typed content parts as one training text per conversation.

A message holds parts: text, images, audio and documents.  `PartVisitor` turns each
into its piece of the text, in order.  An attachment becomes a placeholder; the n-th
placeholder of a conversation belongs to the n-th entry of `attachments`, which has
its reference and the number of tokens that a model reads in its place.

Turns are marked as `<|im_start|>role`, line break, content, `<|im_end|>`, line
break.  All control strings begin with `<|`.  Wherever a text holds `<`, any number of
backslashes and `|`, one backslash is added, which reading takes off again.  So no
text can forge a control string, and other texts stay as they are.

Everything runs as SQL functions; texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PART = "STRUCT<kind STRING, text STRING, ref STRING, width INT, height INT, seconds DOUBLE, pages INT>"


def _escaped(text: str) -> str:
    return rf"regexp_replace({text}, r'<(\\*)\|', r'<\\$1|')"


def _unescaped(text: str) -> str:
    return rf"regexp_replace({text}, r'<\\(\\*)\|', r'<$1|')"


# A role ends at the line break, so it cannot hold one.
ESCAPED_ROLE = _escaped(r"replace(replace(coalesce(role, ''), '%', '%25'), '\n', '%0A')")


def _role(text: str) -> str:
    return rf"replace(replace({_unescaped(text)}, '%0A', '\n'), '%25', '%')"


@dataclass(frozen=True)
class PartVisitor:
    """SQL for each kind of part: what stands in the text, and how many tokens an
    attachment expands to.  An attachment without measures counts as the smallest one."""

    patch: int = 14
    tokens_per_second: float = 25.0
    tokens_per_page: int = 512

    attachments = ("image", "audio", "document")

    def text(self, part: str) -> str:
        return _escaped(f"coalesce({part}.text, '')")

    def placeholder(self, part: str) -> str:
        return f"concat('<|', {part}.kind, '|>')"

    def image(self, part: str) -> str:
        sides = (f"ceil(greatest(coalesce({part}.{side}, 1), 1) / {self.patch})" for side in ("width", "height"))
        return " * ".join(sides)

    def audio(self, part: str) -> str:
        return f"greatest(ceil(coalesce({part}.seconds, 0D) * {self.tokens_per_second}D), 1L)"

    def document(self, part: str) -> str:
        return f"greatest(coalesce({part}.pages, 1), 1) * {self.tokens_per_page}L"

    def is_attachment(self, part: str) -> str:
        return f"coalesce({part}.kind IN {self.attachments}, false)"

    def visit(self, part: str) -> str:
        return f"IF({self.is_attachment(part)}, {self.placeholder(part)}, {self.text(part)})"

    def tokens(self, part: str) -> str:
        cases = " ".join(f"WHEN '{kind}' THEN {getattr(self, kind)(part)}" for kind in self.attachments)
        return f"CAST(CASE {part}.kind {cases} END AS BIGINT)"


def text_messages(table: DataFrame) -> DataFrame:
    """Rows of conv_id, turn, role and text as messages of one text part each."""
    fields = "named_struct('kind', 'text', 'text', text, 'ref', NULL, 'width', NULL, 'height', NULL, 'seconds', NULL, 'pages', NULL)"
    return table.selectExpr("conv_id", "turn", "role", f"CAST(array({fields}) AS ARRAY<{PART}>) AS parts")


def format_chats(messages: DataFrame, visitor: PartVisitor = PartVisitor(), learned_role: str = "assistant") -> DataFrame:
    """One row per conversation of `messages` (conv_id, turn, role, parts; others are ignored).

    * formatted: the text, turns in order of `turn`, NULL first, ties by role and content;
    * turns: where each turn starts in it, and from where to where it counts for the loss
      (the content of the learned role's turns; for others an empty range), in code points;
    * attachments: turn, kind, ref and tokens of each placeholder, in order.

    A NULL role, text or list of parts is empty; a part of unknown kind gives its text.
    Repeated rows are turns of their own, and rows without conv_id form one conversation.
    A conversation is one row, so it has to fit into a task's memory.
    """
    rendered = messages.selectExpr(
        "conv_id",
        "turn",
        f"concat('{START}', {ESCAPED_ROLE}, '\n') AS head",
        f"array_join(transform(parts, p -> {visitor.visit('p')}), '') AS body",
        f"coalesce(role = '{learned_role}', false) AS learned",
        f"""coalesce(transform(filter(parts, p -> {visitor.is_attachment('p')}),
                               p -> struct(p.kind, p.ref, {visitor.tokens('p')} AS tokens)), array()) AS attached""",
    ).withColumn("body", F.coalesce("body", F.lit("")))
    chats = rendered.sparkSession.sql(
        f"""
        SELECT conv_id, array_sort(collect_list(struct(start, turn_number, head, body, learned, attached))) AS turns
        FROM (
            SELECT *, row_number() OVER turns - 1 AS turn_number,
                   coalesce(sum(char_length(head) + char_length(body) + {len(END) + 1}) OVER earlier, 0L) AS start
            FROM {{rendered}}
            WINDOW turns AS (PARTITION BY conv_id ORDER BY turn, head, body),
                   earlier AS (PARTITION BY conv_id ORDER BY turn, head, body
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        ) GROUP BY conv_id
        """,
        rendered=rendered,
    )
    return chats.selectExpr(
        "conv_id",
        f"array_join(transform(turns, t -> concat(t.head, t.body, '{END}\n')), '') AS formatted",
        """transform(turns, t -> struct(t.start, t.start + char_length(t.head) AS loss_from,
             t.start + char_length(t.head) + IF(t.learned, char_length(t.body), 0) AS loss_to)) AS turns""",
        """flatten(transform(turns, t -> transform(t.attached,
             a -> struct(t.turn_number AS turn, a.kind, a.ref, a.tokens)))) AS attachments""",
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """The rows of `format_chats` read back from their text and ranges alone.

    Adds messages, an array of role and parts (kind, text), where neighbouring text parts
    have become one, and learned, the texts that count for the loss, one per turn.
    """
    turn_texts = rf"split(formatted, r'(?=<\|im_start\|>)')"
    content = f"substring(t, instr(t, '\n') + 1, char_length(t) - instr(t, '\n') - {len(END) + 1})"
    # Within a turn's content, `<|` only begins a placeholder; what stands before the first is text.
    pieces = rf"split({content}, r'<\|')"
    parts = f"""flatten(transform({pieces}, (piece, i) -> IF(i = 0,
        array(struct('text' AS kind, {_unescaped('piece')} AS text)),
        array(struct(substring_index(piece, '|>', 1) AS kind, '' AS text),
              struct('text' AS kind, {_unescaped("substring(piece, instr(piece, '|>') + 2)")} AS text)))))"""
    role = _role(f"substring(t, {len(START) + 1}, instr(t, '\n') - {len(START) + 1})")
    return chats.selectExpr(
        "*",
        f"transform({turn_texts}, t -> struct({role} AS role, filter({parts}, p -> p.kind <> 'text' OR p.text <> '') AS parts)) AS messages",
        f"""zip_with({turn_texts}, turns, (t, at) ->
            {_unescaped("substring(t, CAST(at.loss_from - at.start AS INT) + 1, CAST(at.loss_to - at.loss_from AS INT))")}) AS learned""",
    )

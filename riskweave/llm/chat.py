"""Chat formatting that is proven by a grammar round trip, in built-in functions only.

Each turn is rendered, parsed back and compared with its source. If the two differ, more of it is escaped, until
they are identical. The grammar is::

    conversation = { opener(role) body closer(role) | other_opener body newline body other_closer }
    body         = any text without a marker, in which a backslash, "u" and four hex digits stand for a character
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.frames import evaluate_once, text_or_empty, expand_struct
from riskweave.operators.skew import skew_aware_join, replicate_rows_with_index
from riskweave.operators.timeline import Timeline
from riskweave.storage.workspace import stage

# About a million tokens, which is more than a model is trained on at once.
PART_BYTES = 4 << 20
_TURN_OVERHEAD_BYTES = 16
# So much of a role and of a text decides which task sorts a turn. This bounds the size of the cuts between tasks.
_CUT_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """The opening and closing marker of each role. Other roles use ``other`` and are named on its first line."""

    frames: Mapping[str, tuple[str, str]]
    other: tuple[str, str]

    def __post_init__(self):
        if any(one in another for one, another in permutations(self.markers, 2)):
            raise ValueError("No marker may be part of another.")
        if any(
            marker[0].isalnum() or marker[0] in "\\\n" or ord(marker[0]) > 0xFFFF
            for marker in self.markers
        ):
            raise ValueError("A marker must begin with a sign that no escape contains.")
        if len({opener for opener, _ in [*self.frames.values(), self.other]}) <= len(
            self.frames
        ):
            raise ValueError("Each role needs an opening marker of its own.")

    @property
    def markers(self) -> list[str]:
        """All control strings."""
        return sorted(
            {
                marker
                for frame in [*self.frames.values(), self.other]
                for marker in frame
            }
        )

    def render(
        self, role: Column, text: Column, escape: Callable[[Column], Column]
    ) -> Column:
        """A turn as a struct of ``head``, ``body`` and ``tail``."""
        openers = _map_literal(
            {role: opener for role, (opener, _) in self.frames.items()}
        )
        closers = _map_literal(
            {role: closer for role, (_, closer) in self.frames.items()}
        )
        return F.struct(
            F.coalesce(
                openers[role], F.concat(F.lit(self.other[0]), escape(role), F.lit("\n"))
            ).alias("head"),
            escape(text).alias("body"),
            F.coalesce(closers[role], F.lit(self.other[1])).alias("tail"),
        )

    def parse(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of every turn in a text, or null if the text breaks the grammar."""
        any_marker = "|".join(map(re.escape, self.markers))
        markers = F.regexp_extract_all(formatted, F.lit(any_marker), 0)
        return evaluate_once(
            markers,
            lambda found: evaluate_once(
                F.split(formatted, any_marker), partial(self._turns, found)
            ),
        )

    def escape_markers(self, text: Column) -> Column:
        """Escape the first sign of each marker in a text, and of whatever would be read as an escape."""
        for conflict in [*map(_unicode_escape, self._signs), *self.markers]:
            pattern = f"{re.escape(conflict[0])}(?={re.escape(conflict[1:])})"
            text = F.regexp_replace(text, pattern, "\\" + _unicode_escape(conflict[0]))
        return text

    def escape_signs(self, text: Column) -> Column:
        """Escape every sign that means anything to the parser. No text conflicts after that."""
        return reduce(
            lambda done, sign: F.replace(
                done, F.lit(sign), F.lit(_unicode_escape(sign))
            ),
            self._signs,
            text,
        )

    def unescape(self, text: Column) -> Column:
        """Undo either kind of escaping."""
        return reduce(
            lambda done, sign: F.replace(
                done, F.lit(_unicode_escape(sign)), F.lit(sign)
            ),
            self._signs[::-1],
            text,
        )

    @property
    def _signs(self) -> list[str]:
        return ["\\", "\n", *sorted({marker[0] for marker in self.markers})]

    def _turns(self, markers: Column, gaps: Column) -> Column:
        """Markers must come in matching pairs, with a body inside each pair and nothing between pairs."""
        roles = _map_literal(
            {opener: role for role, (opener, _) in self.frames.items()}
        )
        closers = _map_literal(dict([*self.frames.values(), self.other]))

        def turn(opener: Column, index: Column) -> Column:
            body = gaps[2 * index + 1]
            is_other = opener == self.other[0]
            role = F.when(
                is_other, self.unescape(F.substring_index(body, "\n", 1))
            ).otherwise(roles[opener])
            text = F.when(is_other, F.get(F.split(body, "\n", 2), 1)).otherwise(body)
            closed = (F.get(markers, 2 * index + 1) == closers[opener]) & (
                F.get(gaps, 2 * index + 2) == ""
            )
            return F.when(
                closed & text.isNotNull(),
                F.struct(role.alias("role"), self.unescape(text).alias("text")),
            )

        turns = F.transform(F.filter(markers, lambda _, index: index % 2 == 0), turn)
        return evaluate_once(
            turns,
            lambda found: F.when((gaps[0] == "") & F.forall(found, F.isnotnull), found),
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    frames={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[TURN]", "[/TURN]"),
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    trained_role: str = "assistant",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one training text per conversation.

    Returns ``conv_id``, ``part``, ``n_parts``, ``formatted``, ``loss_spans`` (``start`` and exclusive ``end``, in code
    points, of each text of the trained role) and ``n_escaped`` (the turns that needed escaping). Turns are rendered
    before they are shuffled. The assembled text is parsed once more, and the job fails rather than return a wrong one.

    A conversation of more than ``part_bytes`` is cut between turns into ``n_parts`` of equal bytes, however its turns
    are numbered. These are assembled independently and give the whole text in order of ``part``, so no task gathers
    a runaway conversation. A turn belongs to the part where it begins, and a part in which none begins is left out.

    A null role or text is empty. Turns without a number come last, ties go by role and then text, and a repeated
    row is a repeated turn. Rows without ``conv_id`` form one conversation. Other columns are ignored, and no rows
    give no rows.
    """
    source = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    rendered = expand_struct(
        _assign_parts(source, part_bytes),
        _render_lossless_turn(template, F.col("role"), F.col("text")),
    )
    rendered = rendered.withColumn("source_hash", F.xxhash64("role", "text")).drop(
        "text"
    )

    order = [F.asc_nulls_last("turn"), "role", template.unescape(F.col("body"))]
    so_far = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    whole = F.concat("head", "body", "tail")
    placed = rendered.withColumn(
        "end", F.sum(F.length(whole)).over(so_far) - F.length("tail")
    )
    start = (F.col("end") - F.length("body")).alias("start")
    piece = F.struct(
        start, "end", whole.alias("whole"), "role", "source_hash", "escaped"
    )
    chats = placed.groupBy("conv_id", "part", "n_parts").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )

    def verified(formatted: Column) -> Column:
        recovered = F.transform(
            template.parse(formatted),
            lambda turn: F.xxhash64(turn["role"], turn["text"]),
        )
        failure = F.raise_error(
            F.format_string(
                "Conversation %s does not survive the round trip.", "conv_id"
            )
        )
        return F.when(recovered == F.col("pieces.source_hash"), formatted).otherwise(
            failure
        )

    trained = F.filter("pieces", lambda piece: piece["role"] == trained_role)
    spans = F.transform(
        trained,
        lambda piece: F.struct(
            piece["start"].alias("start"), piece["end"].alias("end")
        ),
    )
    return chats.select(
        "conv_id",
        "part",
        "n_parts",
        evaluate_once(F.array_join("pieces.whole", ""), verified).alias("formatted"),
        spans.alias("loss_spans"),
        F.size(F.filter("pieces", lambda piece: piece["escaped"]))
        .cast("long")
        .alias("n_escaped"),
    )


def summarize_formatted_chats(
    chats: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Per conversation, counts and digests of its turns and of the text under the loss mask, from the output alone.

    A digest cannot be put together from those of parts, so the texts of a conversation that was cut must meet here.
    """

    def masked(span: Column) -> Column:
        return template.unescape(
            F.substring("formatted", span["start"] + 1, span["end"] - span["start"])
        )

    loss = F.array_join(F.transform("loss_spans", masked), "")
    parsed = expand_struct(
        chats,
        F.struct(template.parse(F.col("formatted")).alias("turns"), loss.alias("loss")),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    texts = {"turns": F.array_join(lines, ""), "loss": F.col("loss")}
    is_whole = F.col("n_parts") == 1
    carried = (
        F.when(is_whole, F.sha2(text, 256)).otherwise(text).alias(name)
        for name, text in texts.items()
    )
    parts = F.sort_array(F.collect_list(F.struct("part", *carried)))

    def digest(name: str) -> Column:
        joined = F.array_join(parts[name], "")
        return (
            F.when(is_whole, joined)
            .otherwise(F.sha2(joined, 256))
            .alias(f"{name}_sha256")
        )

    counted = parsed.groupBy("conv_id", "n_parts").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        digest("turns"),
        F.sum(F.length("loss")).alias("loss_chars"),
        digest("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.sum("n_escaped").alias("n_escaped"),
    )
    return counted.drop("n_parts")


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """The turns with their ``part`` and the ``n_parts`` of their conversation."""
    size = F.octet_length("text").cast("long") + _TURN_OVERHEAD_BYTES
    keyed = turns.withColumns({"conv_hash": F.xxhash64("conv_id"), "bytes": size})
    totals = keyed.groupBy("conv_hash").agg(F.sum("bytes").alias("total"))
    runaway = stage(totals.filter(F.col("total") > part_bytes))
    in_one_part = [
        *turns.columns,
        F.lit(0).cast("long").alias("part"),
        F.lit(1).cast("long").alias("n_parts"),
    ]
    if not runaway.count:
        return turns.select(in_one_part)

    n_parts = F.ceil(F.col("total") / part_bytes)
    part = F.floor(F.col("offset") / F.col("total") * n_parts)
    cut = _with_byte_offsets(skew_aware_join(keyed, runaway, "conv_hash")).select(
        *turns.columns, part, n_parts
    )
    return (
        skew_aware_join(keyed, runaway, "conv_hash", how="left_anti")
        .select(in_one_part)
        .union(cut)
    )


def _with_byte_offsets(turns: DataFrame) -> DataFrame:
    """Add as ``offset`` the bytes before each turn in its conversation. Equal rows are sorted as one, with a count."""
    role_is_whole = F.length("role") < _CUT_CHARS
    rough_order = {
        "unnumbered": F.isnull("turn"),
        "number": F.zeroifnull("turn"),
        "role_start": F.substring("role", 1, _CUT_CHARS),
        "text_start": F.when(
            role_is_whole, F.substring("text", 1, _CUT_CHARS)
        ).otherwise(""),
    }
    counted = turns.groupBy(turns.columns).agg(F.count("*").alias("copy"))
    counted = stage(counted.withColumns(rough_order), most=F.max("copy"))
    ranges = Timeline.of_stored(counted.rows, ["conv_hash"], list(rough_order))
    in_order = replace(ranges, order=["unnumbered", "number", "role", "text"])
    firsts = in_order.with_sum_before(offset=F.col("copy") * F.col("bytes")).rows
    copies = replicate_rows_with_index(firsts, "copy", counted.measures["most"])
    return copies.withColumn("offset", F.col("offset") + F.col("copy") * F.col("bytes"))


def _render_lossless_turn(template: ChatTemplate, role: Column, text: Column) -> Column:
    """The least escaped rendering of a turn that parses back to it. Later ones are computed only if needed."""
    source = F.array(F.struct(role.alias("role"), text.alias("text")))

    def if_faithful(rendering: Column, escaped: bool) -> Column:
        recovered = template.parse(
            F.concat(rendering["head"], rendering["body"], rendering["tail"])
        )
        return F.when(
            recovered == source, rendering.withField("escaped", F.lit(escaped))
        )

    escapes = [
        lambda unchanged: unchanged,
        template.escape_markers,
        template.escape_signs,
    ]
    attempts = (
        evaluate_once(
            template.render(role, text, escape), partial(if_faithful, escaped=level > 0)
        )
        for level, escape in enumerate(escapes)
    )
    return F.coalesce(*attempts)


def _unicode_escape(sign: str) -> str:
    return f"\\u{ord(sign):04x}"


def _map_literal(pairs: Mapping[str, str]) -> Column:
    return F.create_map(*(F.lit(text) for pair in pairs.items() for text in pair)).cast(
        "map<string,string>"
    )

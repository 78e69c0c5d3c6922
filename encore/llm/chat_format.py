"""Conversations in many layouts, written as one marked text with a loss mask, and read back.

A record may hold a list of messages, a prompt and its answer, an instruction with its input, or a
single turn. Its nested field paths, as far as a layout names them, are hashed, and the hash selects
the layout that says where roles and texts lie. Fields that no layout names are ignored.

Each turn is written as `<turn ROLE>TEXT</turn>` and a line end. Inside a text, a backslash is
doubled and the start of a mark is broken by one, so every text can be read back exactly. The loss
mask gives the places of the assistant's texts, as code points with the end exclusive.

Records without a known layout have no turns (null). Null texts and roles are read as empty. Null and
empty lists of turns are written as an empty text. A conversation is one value, so it has to fit into
one task's memory.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
SPANS = "array<struct<start: bigint, end: bigint>>"
ASSISTANT = "assistant"
END_MARK = "</turn>\n"


@dataclass(frozen=True)
class Fields:
    """Turns with fixed roles, each the text of some fields, joined by a blank line."""

    turns: tuple[tuple[str, tuple[str, ...]], ...]
    optional: tuple[str, ...] = ()

    def path_sets(self) -> list[tuple[str, ...]]:
        paths = [name for _, names in self.turns for name in names]
        fixed = [name for name in paths if name not in self.optional]
        left_out = chain.from_iterable(
            combinations(self.optional, n) for n in range(len(self.optional) + 1))
        return [(*fixed, *some) for some in left_out]

    def read(self, record: Column) -> Column:
        turns = []
        for role, names in self.turns:
            texts = F.filter(F.array(*(text_at(record, name) for name in names)),
                             lambda text: text != "")
            needed = F.lit(any(name not in self.optional for name in names))
            turns.append(F.struct(F.lit(role).alias("role"), F.array_join(texts, "\n\n")
                                  .alias("text"), (needed | (F.size(texts) > 0)).alias("there")))
        return F.transform(F.filter(F.array(*turns), lambda turn: turn["there"]),
                           lambda turn: F.struct(turn["role"], turn["text"]))


@dataclass(frozen=True)
class Listed:
    """Turns in a list of messages that name their role."""

    container: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def path_sets(self) -> list[tuple[str, ...]]:
        # An empty list has no paths of its own.
        return [(self.container,), (self.container, f"{self.container}[].{self.role}",
                                    f"{self.container}[].{self.text}")]

    def read(self, record: Column) -> Column:
        items = F.coalesce(F.try_variant_get(record, f"$.{self.container}", "array<variant>"),
                           F.array().cast("array<variant>"))

        def turn(item: Column) -> Column:
            role = text_at(item, self.role)
            for name, known in self.roles.items():
                role = F.when(role == name, F.lit(known)).otherwise(role)
            return F.struct(role.alias("role"), text_at(item, self.text).alias("text"))

        return F.transform(items, turn)


@dataclass(frozen=True)
class Single:
    """One turn with its role, as in tables that hold a row for each turn."""

    role: str
    text: str

    def path_sets(self) -> list[tuple[str, ...]]:
        return [(self.role, self.text)]

    def read(self, record: Column) -> Column:
        return F.array(F.struct(text_at(record, self.role).alias("role"),
                                text_at(record, self.text).alias("text")))


LAYOUTS = (
    Listed("messages", "role", "content"),
    Listed("conversations", "from", "value", {"human": "user", "gpt": ASSISTANT}),
    Fields((("system", ("system",)), ("user", ("instruction", "input")), (ASSISTANT, ("output",))),
           optional=("system", "input")),
    Fields((("system", ("system",)), ("user", ("prompt",)), (ASSISTANT, ("completion",))),
           optional=("system",)),
    Fields((("system", ("system",)), ("user", ("prompt",)), (ASSISTANT, ("response",))),
           optional=("system",)),
    Fields((("user", ("context", "question")), (ASSISTANT, ("answer",))), optional=("context",)),
    Single("role", "text"),
    Single("role", "content"),
)


def text_at(record: Column, name: str) -> Column:
    return F.coalesce(F.try_variant_get(record, f"$.{name}", "string"), F.lit(""))


def names_in(value: Column) -> Column:
    return F.map_keys(F.try_variant_get(value, "$", "map<string, variant>"))


def path_hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(F.array_distinct(paths)), "\n"))


def fingerprint(record: Column, layouts: tuple = LAYOUTS) -> Column:
    """Hash of the record's nested field paths that some layout names."""
    known = sorted({path for layout in layouts for paths in layout.path_sets() for path in paths})
    found = [F.coalesce(names_in(record), F.array().cast("array<string>"))]
    for container in sorted({path.split("[]")[0] for path in known if "[]" in path}):
        items = F.try_variant_get(record, f"$.{container}", "array<variant>")
        inner = F.flatten(F.transform(items, lambda item: F.coalesce(
            names_in(item), F.array().cast("array<string>"))))
        found.append(F.coalesce(F.transform(F.array_distinct(inner), lambda name: F.concat(
            F.lit(f"{container}[]."), name)), F.array().cast("array<string>")))
    return path_hash(F.array_intersect(F.concat(*found), F.array(*map(F.lit, known))))


def canonical_turns(record: Column, layouts: tuple = LAYOUTS) -> Column:
    """The turns of a variant value in any of the layouts; null where none fits."""
    mark = fingerprint(record, layouts)
    turns = F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        hashes = [path_hash(F.array(*map(F.lit, paths))) for paths in layout.path_sets()]
        turns = F.when(mark.isin(*hashes), layout.read(record).cast(TURNS)).otherwise(turns)
    return turns


def gather_turns(rows: DataFrame, by: str, order: str, turns: str = "turns") -> DataFrame:
    """One row per value of `by`: (by, turns) in the order of `order`, then role and text.

    Rows that repeat a place are all kept; a null place comes first.
    """
    part = F.struct(F.col(order).alias("place"), F.col(turns).alias("turns"))
    return rows.groupBy(by).agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(part)), lambda part: F.coalesce(
            part["turns"], F.array().cast(TURNS)))).alias("turns"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|<(?=/?turn)", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def write_chat(turns: Column) -> Column:
    """struct<formatted string, loss array<struct<start, end>>> for a list of turns."""

    def parts(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        return F.struct(F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">")).alias("head"),
                        escape(F.coalesce(turn["text"], F.lit(""))).alias("body"),
                        (role == ASSISTANT).alias("loss"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["head"])
        end = start + F.char_length(part["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END_MARK)).alias("at"), F.when(
            part["loss"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def written(parts: Column) -> Column:
        text = F.array_join(F.transform(parts, lambda part: F.concat(
            part["head"], part["body"], F.lit(END_MARK))), "")
        start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))
        spans = F.aggregate(parts, start, step, lambda state: state["spans"])
        return F.struct(text.alias("formatted"), spans.alias("loss"))

    # A one-element list names the parts, so that they are made once for both results.
    listed = F.transform(F.coalesce(turns, F.array().cast(TURNS)), parts)
    return F.get(F.transform(F.array(listed), written), 0)


def read_chat(formatted: Column) -> Column:
    """The turns that `write_chat` has written."""
    marked = F.filter(F.split(formatted, END_MARK), lambda part: part != "")
    return F.transform(marked, lambda part: F.struct(
        F.url_decode(F.substr(F.substring_index(part, ">", 1), F.lit(len("<turn ") + 1)))
        .alias("role"),
        unescape(F.substr(part, F.instr(part, ">") + 1)).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """The text under the loss mask without escapes, nothing between its parts."""
    return F.array_join(F.transform(loss, lambda span: unescape(F.substr(
        formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))), "")

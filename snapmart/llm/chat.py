"""Chat formatting with a checked round trip.

A conversation becomes one text; each turn is

    <s>ROLE newline TEXT</s>

A deterministic parser reads turns back. A turn whose text (or role) does not
survive rendering and reparsing as it stands - it holds a turn mark or an
escaped one - is escaped: one backslash goes behind the ``<`` of every mark,
and the parser takes one away. Other turns are left as they are. A result
that still differs from its source is an error, never a silent change.

Rules: NULL text or role counts as empty; turns are ordered by turn number,
NULL first, ties by role and text; repeated rows are repeated turns; an empty
table gives an empty result; extra columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
TURN_PATTERN = r"(?s)<s>([^\n]*)\n(.*?)</s>"


def escape_text(text: Column) -> Column:
    """Put a backslash behind the ``<`` of every turn mark, escaped marks included."""
    return F.regexp_replace(text, r"<(\\*/?s>)", r"<\\$1")


def unescape_text(text: Column) -> Column:
    """Undo ``escape_text``."""
    return F.regexp_replace(text, r"<\\(\\*/?s>)", "<$1")


def escape_role(role: Column) -> Column:
    """A role on one line and without marks: ``escape_text`` plus ``\\n`` and ``\\\\`` for line ends and backslashes."""
    return F.replace(F.replace(escape_text(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    """Undo ``escape_role``."""
    halves = F.transform(F.split(role, r"\\\\", -1), lambda x: F.replace(x, F.lit("\\n"), F.lit("\n")))
    return unescape_text(F.array_join(halves, "\\"))


def parse_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation: array of (role, text) as they were in the source."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(TURN_PATTERN), F.lit(i)) for i in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape_role(r).alias("role"), unescape_text(t).alias("text")))


def format_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text).

    Returns conv_id, ``formatted``, ``n_turns`` and ``loss_spans``: start and
    length, in code points of ``formatted``, of every text by ``learned_role``,
    the parts a model is trained on.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))

    def rendered(r: Column, t: Column) -> Column:
        return F.concat(F.lit(OPEN), r, F.lit("\n"), t, F.lit(CLOSE))

    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    order = F.struct(F.col("turn"), F.col("role"), F.col("text"))
    turns = (
        conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), rendered(role, text).alias("plain"), source.alias("source"))
        .withColumn("keeps", parse_turns(F.col("plain")) == F.col("source"))
        .withColumn("piece", F.when(F.col("keeps"), F.col("plain")).otherwise(rendered(escape_role(F.col("role")), escape_text(F.col("text")))))
    )
    before = Window.partitionBy("conv_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    header = F.char_length(F.substring_index("piece", "\n", 1)) + 1
    placed = turns.select(
        "conv_id", order.alias("place"), "role", "text", "piece",
        (F.coalesce(F.sum(F.char_length("piece").cast("long")).over(before), F.lit(0)) + header).alias("start"),
        (F.char_length("piece") - header - len(CLOSE)).cast("long").alias("length"),
    )
    span = F.when(F.col("role") == learned_role, F.struct("start", "length"))
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "piece", "role", "text", span.alias("span")))).alias("t")
    ).select(
        "conv_id", F.array_join("t.piece", "").alias("formatted"), F.size("t").cast("long").alias("n_turns"),
        F.filter("t.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.transform("t", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("source"),
    )
    same = parse_turns(F.col("formatted")) == F.col("source")
    changed = F.raise_error(F.concat(F.lit("conversation changed by formatting: "), F.col("conv_id").cast("string")))
    return whole.select("conv_id", F.when(same, F.col("formatted")).otherwise(changed).alias("formatted"), "n_turns", "loss_spans")


def format_digests(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations, as counts and digests."""
    told = F.transform(parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform("loss_spans", lambda s: unescape_text(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return formatted.select("conv_id", "formatted", F.array_join(masked, "").alias("loss"), told.alias("told")).select(
        "conv_id", F.size("told").cast("long").alias("n_turns"), F.sha2(F.array_join("told", ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

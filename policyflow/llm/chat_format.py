"""Chat formatting with a grammar round trip.

A conversation is rendered to one string that a deterministic parser can read
back. The grammar has one rule per turn::

    turn := "<s>" role "[INST]" text "[/INST]</s>"     (texts without loss)
          | "<s>" role "[TRAIN]" text "[/TRAIN]</s>"   (texts under the loss mask)

A conversation is first rendered as it stands and parsed; every turn that does
not come back as it was is then escaped, which is reversible for any text, so
the second reading always gives the turns of the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings of the template and how they are written inside texts. The escape sign comes first.
ESCAPES = {"\\": "\\b", "<s>": "\\s", "</s>": "\\e", "[INST]": "\\i", "[/INST]": "\\j", "[TRAIN]": "\\t",
           "[/TRAIN]": "\\u"}
#: The role whose texts are learned.
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Write control strings so that none is left; :func:`unescape` restores the text."""
    for plain, written in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _rendered(role: Column, text: Column) -> Column:
    learned = role == LEARNED_ROLE
    return F.concat(F.lit("<s>"), role, F.when(learned, "[TRAIN]").otherwise("[INST]"), text,
                    F.when(learned, "[/TRAIN]</s>").otherwise("[/INST]</s>"))


def parse(formatted: Column) -> Column:
    """Turns of a rendered conversation: array of (role, text, learned), texts unescaped.

    A turn ends at the first end mark; anything that breaks the grammar
    comes back as a turn of NULLs.
    """
    parts = F.split(formatted, F.lit("</s>"))
    turns = F.slice(parts, 1, F.size(parts) - 1)
    grammar = r"(?s)^<s>(.*?)\[(INST|TRAIN)\](.*)\[/\2\]$"

    def read(turn: Column) -> Column:
        fits = turn.rlike(grammar)
        found = [F.when(fits, F.regexp_extract(turn, grammar, i)) for i in (1, 2, 3)]
        return F.struct(unescape(found[0]).alias("role"), unescape(found[2]).alias("text"),
                        (found[1] == "TRAIN").alias("learned"))

    return F.transform(turns, read)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``turns`` as parsed from it.

    ``turns`` needs conv_id, turn, role and text. Rows are ordered by turn
    (NULL first), ties by role and text; repeated rows are repeated turns. NULL
    roles and texts count as empty, and a NULL conv_id is a conversation of
    its own. Other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # A turn is tried as it stands: alone in a conversation, does it come back?
    back = parse(_rendered(role, text))
    same = (F.size(back) == 1) & back[0]["role"].eqNullSafe(role) & back[0]["text"].eqNullSafe(text)
    safe = F.when(same, _rendered(role, text)).otherwise(_rendered(escape(role), escape(text)))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", role.alias("role"), text.alias("text"), safe.alias("safe")))).alias("source"))
    formatted = whole.select("conv_id", F.array_join(F.transform("source", lambda x: x["safe"]), "").alias("formatted"))
    return formatted.withColumn("turns", parse(F.col("formatted")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from its string.

    ``turns_sha256`` covers role and text of all turns, each followed by a
    line feed; ``loss_sha256`` and ``loss_chars`` the learned texts, one after
    another.
    """
    back = format_conversations(turns)
    all_turns = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("turns", lambda x: x["learned"]), lambda x: x["text"]), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_turns, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))

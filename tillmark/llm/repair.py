"""Repair conversations with missing, blank, duplicate, truncated or misattributed turns.

Conversations are first split by size. Nearly all are short and are repaired in one shuffle. Long
ones are split into segments, which takes several shuffles. Both paths use the edit search in
``turn_edits``.
"""

from collections.abc import Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from tillmark.llm.groups import join_by_size, stored
from tillmark.llm.long_chats import LongChatRepairer
from tillmark.llm.short_chats import ShortChatRepairer
from tillmark.llm.turn_columns import FAULTS

_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_WHOLE_TURNS = 256
_WHOLE_BYTES = 1 << 20
_SEGMENT_TURNS = 10_000


class RepairResult(NamedTuple):
    """A ``report`` with one row per conversation, and the repaired ``turns``."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame,
    *,
    whole_turns: int = _WHOLE_TURNS,
    segment_turns: int = _SEGMENT_TURNS,
) -> RepairResult:
    """Apply the minimum-cost edits that make each conversation's roles match ``(s?(ua)+)?``.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Roles are identified by
    their first letter. A turn's fault is the first that applies: blank, duplicate (same role and
    text as an earlier turn) or truncated (does not end in ``.``, ``!`` or ``?``). Edit costs are 0
    for Keep, 3 for Rerole (change the role to user or assistant), 4 for Delete and 3 for Insert
    (add an empty turn). Blank and duplicate turns must be deleted, and retaining a truncated turn
    adds 3. Cost ties are broken by the lexicographic order of the edit initials. Conversations
    larger than ``whole_turns`` turns or 1 MiB are split into segments of ``segment_turns`` turns.
    Both parameters limit the work per task and do not affect the repair.

    The report has ``conv_id``, ``gaps`` (missing turn numbers), the counts ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` (adjacent turns whose roles do not alternate),
    ``cost`` and ``audit`` (the edit initials). The repaired turns have ``conv_id``, ``position``
    (increasing, with gaps), ``edit``, ``turn`` (null if inserted), ``role`` and ``text``.

    A null text is blank, a null role is invalid, and null turn numbers sort first. Rows with a null
    ``conv_id`` form one conversation. Ties on ``turn`` are ordered by role and text, and a repeated
    row counts as a duplicate. Texts are never truncated. Empty input returns no rows, and other
    columns are ignored.
    """
    repairers = _build_repairers_by_size(turns, whole_turns, segment_turns)
    dfs = _union_all(r.report() for r in repairers), _union_all(
        r.turns() for r in repairers
    )
    return RepairResult(*(df.select("chat.conv_id", *df.columns[1:]) for df in dfs))


def audit_repairs(
    turns: DataFrame, conversations: DataFrame | None = None, **options
) -> DataFrame:
    """Return the :func:`repair_conversations` report with a digest of each repaired transcript.

    ``repaired_sha256`` hashes the ``role:text`` lines. Any ``conv_id`` in ``conversations`` with no
    turns is also reported, with zero counts, an empty audit and the digest of an empty string.
    """
    report = _union_all(
        r.report_with_digests() for r in _build_repairers_by_size(turns, **options)
    )
    if conversations is not None:
        chat_ids = conversations.select(struct("conv_id").alias("chat")).distinct()
        report = report.join(chat_ids, "chat", "full")
    return report.select(
        "chat.conv_id",
        *(
            when(isnull("audit"), 0).otherwise(col(name)).alias(name)
            for name in _COUNT_COLUMNS
        ),
        coalesce("audit", lit("")).alias("audit"),
        coalesce("digest", sha2(lit(""), 256)).alias("repaired_sha256"),
    )


def _build_repairers_by_size(
    turns: DataFrame,
    whole_turns: int = _WHOLE_TURNS,
    segment_turns: int = _SEGMENT_TURNS,
) -> list[ShortChatRepairer | LongChatRepairer]:
    """Return a repairer for short conversations, plus one for long conversations if any exist."""
    if segment_turns < 1:
        raise ValueError("segment_turns must be positive")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    # Wrap the id in a struct to make the join key null-safe.
    df = turns.select(struct("conv_id"), col("turn").cast("long"), role, text)
    df = df.toDF("chat", "turn", "role", "text")

    n_bytes = F.sum(octet_length("role")) + F.sum(octet_length("text"))
    is_long = ((count("*") > whole_turns) | (n_bytes > _WHOLE_BYTES)).alias("is_long")
    long_chats = stored(
        df.groupBy("chat").agg(is_long).filter("is_long").select("chat")
    )
    if long_chats.isEmpty():
        return [ShortChatRepairer(df)]
    id_bytes = octet_length(col("chat").cast("string")) + 32
    join_long_chats = partial(join_by_size, df, long_chats, "chat", row_bytes=id_bytes)
    return [
        ShortChatRepairer(join_long_chats("anti")),
        LongChatRepairer(stored(join_long_chats("semi")), segment_turns),
    ]


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)

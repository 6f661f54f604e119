"""PII pseudonymization with keyed surrogates, implemented entirely in Spark SQL.

Email, IP and MAC addresses, phone, card, bank account and national id numbers, secrets and names
are detected by regex (see ``entities``). Across the corpus, all mentions of an entity get the same
surrogate, distinct entities get distinct surrogates, and only given-name surrogates can collide
with a real entity. Only documents with a mention are staged and shuffled; the rest pass through.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.documents import to_keyed_rows
from reelstat.llm.entities import (
    GIVEN_NAMES,
    NameLists,
    normalize_mention,
    classify_mention,
    build_mention_pattern,
    may_contain_mention,
)
from reelstat.llm.surrogates import given_name_surrogate, surrogate, format_like_mention
from reelstat.operators.joins import join_salted
from reelstat.scratch import staged

INITIAL_ATTEMPTS = 2


def pseudonymize_pii(
    docs: DataFrame,
    secret_key: str,
    report: str | None = None,
    given_names: NameLists = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, preserving all rows and columns of ``docs``.

    The result is deterministic for a given ``secret_key`` and corpus. Protect the key, along with
    the job's query plans and logs: anyone who has it can verify a guessed original value.
    ``report`` names a column to add or replace, which lists the ``kind`` and ``surrogate`` of each
    mention in order.

    ``given_names`` lists the names to detect by (script, gender), and a name's surrogate comes from
    the same list. Any script with space-delimited words is supported. The lists are compiled into
    a regex, so the processing time per text grows with their length.

    Texts without a mention, including null and empty ones, are unchanged. Each row is rewritten
    from its own text even if its id is null or duplicated, and duplicate rows are preserved.
    """
    text = F.col("row.text")
    pattern = build_mention_pattern(text, given_names)
    is_affected = may_contain_mention(text, given_names)
    affected_df = staged(
        to_keyed_rows(docs)
        .filter(is_affected)
        .withColumn("mentions", F.regexp_extract_all(text, pattern, 0))
    )
    mention = F.col("mention")
    kind = F.col("kind")
    entity = F.col("entity")
    mentions = (
        affected_df.select("key", F.posexplode("mentions").alias("place", "mention"))
        .withColumn("kind", classify_mention(mention, given_names))
        .withColumn("entity", normalize_mention(mention, kind))
    )
    surrogates = assign_surrogates(
        mentions.select("kind", "entity"), secret_key, given_names
    )
    formatted = format_like_mention(mention, kind, entity, F.col("surrogate"))
    replacements = (
        join_salted(mentions, surrogates, ["kind", "entity"])
        .select(
            "key",
            F.struct("place", "kind", formatted.alias("surrogate")).alias("replaced"),
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("replaced")).alias("replaced"))
    )

    replaced = F.transform(
        F.coalesce("replaced", F.array()), lambda x: x.dropFields("place")
    )
    gaps = F.split(text, pattern)
    segments = F.zip_with(
        gaps, "replaced", lambda gap, entry: F.concat_ws("", gap, entry.surrogate)
    )
    rewritten_df = (
        affected_df.join(replacements, "key", "left")
        .withColumn("replaced", replaced)
        .select(
            F.col("row").withField("text", F.array_join(segments, "")).alias("row"),
            "replaced",
        )
    )
    unchanged_df = to_keyed_rows(docs).filter(~is_affected).select("row", F.array())
    row = (
        F.col("row")
        if report is None
        else F.col("row").withField(report, F.col("replaced"))
    )
    return rewritten_df.union(unchanged_df).select(row.alias("row")).select("row.*")


def assign_surrogates(
    entities: DataFrame, secret_key: str, given_names: NameLists = GIVEN_NAMES
) -> DataFrame:
    """Assign a collision-free ``surrogate`` to each distinct (``kind``, ``entity``).

    Each round generates a few candidates per entity. Candidates that match a real entity or an
    assigned surrogate are discarded; other collisions are resolved by earliest attempt, then
    smallest entity. Unassigned entities retry with more candidates. Both steps are aggregations, so
    a format with many collisions cannot overload a single task.
    """
    kind = F.col("kind")
    entity = F.col("entity")
    attempt = F.col("attempt")
    entities = staged(entities.distinct())
    given_name_df = entities.filter(kind == "given_name")
    assigned_dfs = [
        given_name_df.withColumn(
            "surrogate", given_name_surrogate(entity, secret_key, given_names)
        )
    ]
    pending_df = entities.filter(kind != "given_name")
    attempts = range(INITIAL_ATTEMPTS)
    reserved_df = entities.select(entity.alias("surrogate"))
    candidate = surrogate(kind, entity, attempt, secret_key, given_names)
    while not pending_df.isEmpty():
        attempt_numbers = F.explode(F.sequence(F.lit(attempts[0]), F.lit(attempts[-1])))
        round_df = staged(
            pending_df.withColumn("attempt", attempt_numbers)
            .withColumn("surrogate", candidate)
            .unionByName(
                reserved_df.withColumn("attempt", F.lit(-1)), allowMissingColumns=True
            )
            .groupBy("surrogate")
            .agg(F.min(F.struct("attempt", "kind", "entity")).alias("winner"))
            .filter(
                F.when(F.col("surrogate").isNotNull(), F.col("winner.attempt")) >= 0
            )
            .select("winner.*", "surrogate")
            .unionByName(pending_df, allowMissingColumns=True)
            .groupBy("kind", "entity")
            .agg(F.min_by("surrogate", "attempt").alias("surrogate"))
        )
        assigned_dfs.append(round_df.filter(F.col("surrogate").isNotNull()))
        reserved_df = reserved_df.union(assigned_dfs[-1].select("surrogate"))
        pending_df = round_df.filter(F.col("surrogate").isNull()).drop("surrogate")
        attempts = range(attempts.stop, 3 * attempts.stop)
    return reduce(DataFrame.unionByName, assigned_dfs)

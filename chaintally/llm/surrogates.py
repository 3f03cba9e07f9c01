"""Replace personal data (PII) with consistent surrogates, using only built-in Spark functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.lookalikes import (
    normalize_entity,
    given_name_mapping,
    propose_surrogates,
    match_formatting,
)
from chaintally.llm.names import (
    CONTEXT_CHARS,
    flag_confident_names,
    find_name_mentions,
    build_name_vocabulary,
    find_texts_with_names,
)
from chaintally.llm.personal_data import (
    ANY_PERSONAL_DATA,
    CANDIDATE,
    is_word,
    parse_mention,
)
from chaintally.operators.joins import lookup, prefilter_by_keys, split_by_keys
from chaintally.sources.scratch import materialize_with_metric, written

SECRET_CONFIG_KEY = "spark.chaintally.surrogates.secret"

# A format is considered exhausted once this many proposals for an entity are all already in use.
_MAX_PROPOSALS = 256
_MENTION_KEY_COLUMNS = ["text_key", "place"]


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """Assign each entity a surrogate that is unique within its kind.

    Takes distinct ``kind, entity`` rows with an optional ``gender`` column, and returns
    ``kind, entity, stand_in``.

    Known given names are permuted among themselves. For other entities, surrogates are proposed in
    growing batches until one is found that is not a real entity, not already assigned, and not
    selected by an entity that sorts earlier. A surrogate is lengthened only if its format is
    exhausted.
    """
    if "gender" not in entities.columns:
        entities = entities.withColumn("gender", F.lit(None).cast("string"))
    entities = written(entities)
    name_mapping = given_name_mapping(secret_key)
    is_given_name = (F.col("kind") == "name") & F.map_contains_key(
        name_mapping, F.col("entity")
    )
    mapped_names = entities.filter(is_given_name).withColumn(
        "stand_in", name_mapping[F.col("entity")]
    )
    assignments = [mapped_names.drop("gender")]
    reserved = mapped_names.select("kind", "stand_in").union(
        entities.select("kind", "entity")
    )
    pending = entities.filter(~is_given_name).withColumn("growth", F.lit(0))
    num_pending, attempts = pending.count(), range(1)
    while num_pending:
        attempt = F.explode(F.sequence(F.lit(attempts[0]), F.lit(attempts[-1])))
        proposals = written(
            propose_surrogates(pending.withColumn("attempt", attempt), secret_key)
        )
        available = proposals.join(reserved, reserved.columns, "left_anti").groupBy(
            "kind", "entity"
        )
        first_available = available.agg(
            F.min_by("stand_in", "attempt").alias("stand_in")
        )
        assigned = first_available.groupBy("kind", "stand_in").agg(
            F.min("entity").alias("entity")
        )
        assigned, num_assigned = materialize_with_metric(written, assigned, "count(*)")
        assignments.append(assigned)
        if num_pending := num_pending - num_assigned:
            is_exhausted = F.isnull("stand_in") & F.lit(len(attempts) == _MAX_PROPOSALS)
            pending = written(
                pending.join(assigned, ["kind", "entity"], "left_anti")
                .join(first_available, ["kind", "entity"], "left")
                .withColumn("growth", F.col("growth") + is_exhausted.cast("int"))
                .drop("stand_in")
            )
            reserved = reserved.unionByName(assigned.drop("entity"))
            batch_size = min(16 * len(attempts), _MAX_PROPOSALS)
            attempts = range(attempts.stop, attempts.stop + batch_size)
    return reduce(DataFrame.unionByName, assignments)


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per ``CANDIDATE`` match in each text, with its left and right context."""
    match_arrays = texts.select(
        "text_key",
        F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("mention"),
        F.split("text", CANDIDATE).alias("gaps"),
    ).selectExpr(
        "text_key",
        "mention",
        f"transform(slice(gaps, 1, size(mention)), gap -> right(gap, {CONTEXT_CHARS})) AS lefts",
        f"transform(slice(gaps, 2, size(mention)), gap -> left(gap, {CONTEXT_CHARS})) AS rights",
    )
    matches = match_arrays.selectExpr(
        "text_key", "posexplode(arrays_zip(mention, lefts, rights))"
    )
    columns = ["text_key", "place", "mention", "left_context", "right_context"]
    return matches.select("text_key", "pos", "col.*").toDF(*columns)


def _detect_personal_data(
    texts: DataFrame, flagged_texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate mentions (see :func:`_extract_candidates`) and those classified as PII.

    Scans ``flagged_texts``, plus any other text in which a name found in them appears on its own.
    """
    vocabulary = build_name_vocabulary(texts, flagged_texts)
    is_single_word = is_word(F.col("mention"))

    def scan_texts(texts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        matches = written(_extract_candidates(texts_df))
        return matches, written(
            flag_confident_names(matches.filter(is_single_word), vocabulary)
        )

    candidates, words = scan_texts(flagged_texts)
    extra_keys = find_texts_with_names(texts, words).join(
        flagged_texts, "text_key", "left_anti"
    )
    extra_keys, num_extra = materialize_with_metric(written, extra_keys, "count(*)")
    if num_extra:
        extra_results = scan_texts(
            prefilter_by_keys(texts, extra_keys, num_extra)
            .distinct()
            .join(extra_keys, "text_key")
        )
        candidates, words = map(DataFrame.union, (candidates, words), extra_results)
    pii_mentions = (
        find_name_mentions(words, vocabulary)
        .unionByName(candidates.filter(~is_single_word), allowMissingColumns=True)
        .select(
            *_MENTION_KEY_COLUMNS,
            "gender",
            parse_mention(F.col("mention")).alias("parts"),
        )
        .select(*_MENTION_KEY_COLUMNS, "gender", "parts.*")
    )
    entity = normalize_entity(F.col("kind"), F.col("value"))
    return candidates, written(pii_mentions.withColumn("entity", entity))


def _rewrite_mentions(
    candidates: DataFrame, pii_mentions: DataFrame, secret_key: str
) -> DataFrame:
    """Apply surrogates and return ``text_key, mentions, n_replaced`` for each changed text."""
    gender_vote = "sign(count_if(gender = 'female') - count_if(gender = 'male'))"
    gender = F.expr(
        f"CASE {gender_vote} WHEN 1 THEN 'female' WHEN -1 THEN 'male' END AS gender"
    )
    surrogates = assign_surrogates(
        pii_mentions.groupBy("kind", "entity").agg(gender), secret_key
    )
    replacement = match_formatting(F.col("kind"), F.col("value"), F.col("stand_in"))
    with_surrogates = lookup(
        pii_mentions, surrogates, ["kind", "entity"], spread_by=_MENTION_KEY_COLUMNS
    )
    return (
        with_surrogates.select(
            *_MENTION_KEY_COLUMNS, F.concat("before", replacement, "after").alias("new")
        )
        .unionByName(
            candidates.select(*_MENTION_KEY_COLUMNS, "mention"),
            allowMissingColumns=True,
        )
        .repartition("text_key")
        .groupBy(*_MENTION_KEY_COLUMNS)
        .agg(F.max("new").alias("new"), F.max("mention").alias("old"))
        .withColumn("mention", F.coalesce("new", "old"))
        .groupBy("text_key")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, mention))).mention AS mentions"
            ),
            F.count("new").alias("n_replaced"),
        )
        .filter("n_replaced > 0")
    )


def _derive_key(texts: DataFrame) -> str:
    hash_sums = [
        F.sum(F.xxhash64(F.lit(i), "text_key").cast("decimal(38)")) for i in range(4)
    ]
    return " ".join(map(str, texts.agg(*hash_sums).first()))


def replace_personal_data(
    documents: DataFrame, secret_key: str | None = None, count_as: str = "n_replaced"
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the replacement count as ``count_as``.

    Detects email, street, IP and MAC addresses; phone, card, bank and social security numbers;
    passwords and other secrets; and personal names (see :mod:`.names`). Each entity maps to the
    same surrogate across the table, regardless of punctuation or case, and different entities map
    to different surrogates.

    ``secret_key`` defaults to the Spark config value for ``SECRET_CONFIG_KEY``, falling back to a
    digest of all texts that may contain PII, which cannot be reproduced without the originals. The
    key appears in query plans, so protect event logs as you would the data. Only texts that may
    contain PII are materialized and shuffled.

    All other texts, including null and empty ones, are returned unchanged, and long texts are not
    truncated. Null ids, duplicate rows and other columns pass through, except that an existing
    ``count_as`` column is replaced. A name has no gender if its titles are evenly split between
    genders. Empty input produces empty output.
    """
    documents = documents.drop(count_as)
    text_key = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key")
    texts = documents.select(text_key, "text")
    flagged_texts = written(
        texts.filter(F.col("text").rlike(ANY_PERSONAL_DATA)).distinct()
    )
    secret_key = (
        secret_key
        or documents.sparkSession.conf.get(SECRET_CONFIG_KEY, None)
        or _derive_key(flagged_texts)
    )
    changes = _rewrite_mentions(
        *_detect_personal_data(texts, flagged_texts), secret_key
    )
    changes, num_changes = materialize_with_metric(written, changes, "count(*)")

    keyed_rows = documents.select(text_key, F.struct("*").alias("row"))
    candidate_rows, unchanged_rows = split_by_keys(
        keyed_rows, changes.select("text_key"), num_changes
    )
    gaps = F.split("row.text", CANDIDATE)
    text = F.array_join(
        F.zip_with(
            gaps, "mentions", lambda gap, mention: F.concat_ws("", gap, mention)
        ),
        "",
    )
    text = F.when(F.col("n_replaced") > 0, text).otherwise(F.col("row.text"))
    joined = lookup(candidate_rows, changes, "text_key", "left", spread_by="row.doc_id")
    rewritten = joined.select(
        F.col("row").withField("text", text), F.zeroifnull("n_replaced")
    )
    results = unchanged_rows.select("row", F.lit(0).alias("n_replaced")).union(
        rewritten
    )
    return results.select("row.*", F.col("n_replaced").alias(count_as))

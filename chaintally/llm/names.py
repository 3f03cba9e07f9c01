"""Detect person names among capitalised words, using local context and corpus statistics.

A word that also appears in lower case in the corpus is a common word (the ``ordinary`` column).
Adjacent capitalised words form a run. A run is classified as a name if it follows a title or an
introduction, starts with a common given name, is next to a verb that takes a person, or contains
no common words. The words of those names are then used as evidence to detect further runs and
standalone mentions across all texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.llm.personal_data import (
    GIVEN_NAMES,
    NAME_INTRODUCTION,
    NAME_GAP,
    POSSIBLE_NAME,
    TITLES,
    WORD,
)
from chaintally.operators.joins import lookup, prefilter_by_keys
from chaintally.sources.scratch import written

# Number of context characters needed on each side of a word.
CONTEXT_CHARS = 32

# Words that often appear capitalised right before a name, in English, German, French and Spanish.
_LEAD_IN_WORDS = (
    "about after also and as ask at because before both but by call contact dear did for from "
    "hello hi his her however if in is it later meet my of on our please see since so tell thank "
    "thanks that the their then these this to today tomorrow was we what when where while who why "
    "with yesterday your "
    "am auf bei das dem den der die ein eine für hallo im liebe lieber mit nach und "
    "avec bonjour cher chère dans et la le les par pour un une con el en hola las los para por una"
)
# Words that indicate the name of a place, an institution, a work or a day.
_NON_PERSON_WORDS = (
    "new north south east west united saint san santa mount lake river sea ocean island islands "
    "city county kingdom republic states street avenue road square bridge airport station "
    "academy agency association bank church college committee company corp corporation council "
    "court department foundation gmbh group hospital hotel inc institute library ltd ministry "
    "museum office party press school society software systems times union university "
    "act award commons copyright edition law licence license prize rights version war "
    "monday tuesday wednesday thursday friday saturday sunday"
)
# Verbs that take a person as object or subject, and pronouns that suggest the prior word is a verb.
_PERSON_AFTER = (
    "asked|hired|interviewed|invited|married|met|thanked|told|(?:signed|written) by"
)
_PERSON_BEFORE = (
    "added|asked|died|explained|married|met|replied|said|says|spoke|told|was born|who|writes|wrote"
    "|sagte|schrieb|a dit|a écrit|dijo|escribió"
)
_PRONOUN = "I|you|he|she|it|we|they|there"

# A word is common if it is in lower case in at least this fraction of the texts that contain it.
_COMMON_WORD_RATIO = 0.1
# A non-rare word, such as a common given name, counts as a standalone mention only in a text that
# also uses it in a detected name.
_IS_RARE = "NOT (ordinary OR given OR lead_in OR thing)"
# Matches any word except the lower-case parts of addresses and identifiers.
_WORD_USAGE_PATTERN = rf"(?<!\S)\p{{Ll}}++(?![@.\w]\w)|(?=\p{{Lu}}){WORD}"


def _matches(text_col: str, pattern: str) -> Column:
    return F.explode(
        F.array_distinct(F.regexp_extract_all(text_col, F.lit(pattern), 0))
    )


def _find_word_usages(texts: DataFrame, pattern: str, words: DataFrame) -> DataFrame:
    """Return ``text_key, spelling, word`` for each text's distinct matches that may be in ``words``.

    ``words`` must be materialised. Other matches are filtered out during the scan, and the scan is
    skipped if ``words`` is empty.
    """
    usages = texts.select("text_key", _matches("text", pattern).alias("spelling"))
    usages = usages.withColumn("word", F.lower("spelling"))
    word_count = words.count()
    return (
        prefilter_by_keys(usages, words, word_count) if word_count else usages.limit(0)
    )


def build_name_vocabulary(texts: DataFrame, candidate_texts: DataFrame) -> DataFrame:
    """Return ``word, ordinary`` for the words of possible names in ``candidate_texts``.

    The ``ordinary`` flag is computed over all ``texts``.
    """
    runs = candidate_texts.select(_matches("text", POSSIBLE_NAME).alias("run"))
    spellings = runs.select(_matches("run", WORD).alias("spelling"))
    candidate_words = written(
        spellings.select(F.lower("spelling").alias("word")).distinct()
    )
    is_common = F.expr(f"avg(int(word = spelling)) >= {_COMMON_WORD_RATIO} AS ordinary")
    flagged = (
        _find_word_usages(texts, _WORD_USAGE_PATTERN, candidate_words)
        .groupBy("word")
        .agg(is_common)
    )
    return written(flagged.join(candidate_words, "word", "left_semi"))


def find_texts_with_names(texts: DataFrame, flagged_words: DataFrame) -> DataFrame:
    """Return the ``text_key`` of every text that contains a rare word from a confident name.

    ``flagged_words`` comes from :func:`flag_confident_names`. False positives are possible.
    """
    rare_words = written(
        flagged_words.filter(f"named AND {_IS_RARE}").select("word").distinct()
    )
    return (
        _find_word_usages(texts, rf"(?=\p{{Lu}}){WORD}", rare_words)
        .select("text_key")
        .distinct()
    )


def _is_word_in(words: str) -> Column:
    return F.expr(f"word IN {tuple(words.lower().split())}")


def _with_context_flags(words: DataFrame) -> DataFrame:
    before = F.col("left_context")
    after = F.col("right_context")
    gender = F.when(_is_word_in(TITLES["female"]), "female").when(
        _is_word_in(TITLES["male"]), "male"
    )
    flags = {
        "gender": gender,
        "title": _is_word_in(" ".join(TITLES.values())),
        "given": _is_word_in(" ".join(GIVEN_NAMES.values())),
        "lead_in": _is_word_in(_LEAD_IN_WORDS),
        "thing": _is_word_in(_NON_PERSON_WORDS),
        "capitals": F.col("mention") == F.upper("mention"),
        "linked": before.rlike(rf"\A{NAME_GAP}\z"),
        "dotted": before.rlike(rf"\A\.{NAME_GAP}\z"),
        "opens": before.rlike(r"[.!?:\n]\P{L}*+\z")
        | F.expr("place = 0") & ~before.rlike(r"\p{L}"),
        "introduced": before.rlike(rf"(?:{NAME_INTRODUCTION}) \z"),
        "personal": before.rlike(rf"\b(?:{_PERSON_AFTER}) \z")
        | after.rlike(rf"\A,? (?:{_PERSON_BEFORE})(?!\p{{L}})"),
        "governs": after.rlike(rf"\A (?:{_PRONOUN})\b"),
    }
    return words.withColumns(flags).drop("left_context", "right_context")


def _with_run_positions(words: DataFrame) -> DataFrame:
    """Add each word's ``run`` id and its ``position`` within the run, not counting titles."""
    text_window = Window.partitionBy("text_key").orderBy("place")

    def lag_flag(condition: str) -> Column:
        return F.lag(F.expr(condition), 1, False).over(text_window)

    is_adjacent = F.lag("place", 1, -2).over(text_window) == F.col("place") - 1
    is_linked = is_adjacent & (F.col("linked") | F.col("dotted") & lag_flag("title"))
    words = words.withColumn("linked", is_linked)
    next_two_linked = F.lead("linked", 1, False).over(text_window) & F.lead(
        "linked", 2, False
    ).over(text_window)
    # These words are capitalised because they start a sentence or are a role such as President.
    is_prefix = F.expr("ordinary AND NOT (linked OR given OR title)") & (
        F.col("opens") | next_two_linked
    )
    words = words.withColumn("apart", F.col("lead_in") | is_prefix)
    is_run_start = ~F.col("linked") | ~lag_flag("title") & (
        lag_flag("apart")
        | F.expr("lead_in OR title")
        | F.col("given") & lag_flag("NOT given AND (opens OR capitals OR ordinary)")
    )
    words = words.withColumn("starts", is_run_start).withColumn(
        "run", F.count_if("starts").over(text_window)
    )
    run_window = Window.partitionBy("text_key", "run").orderBy("place")
    return words.withColumn("position", F.count_if(~F.col("title")).over(run_window))


def _with_run_aggregates(words: DataFrame, **aggregates: str) -> DataFrame:
    run_window = Window.partitionBy("text_key", "run")
    return words.withColumns(
        {name: F.expr(sql).over(run_window) for name, sql in aggregates.items()}
    )


def flag_confident_names(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return in-vocabulary words, flagging as ``named`` those that need no evidence from other names.

    ``words`` must be materialised and have ``text_key, place, mention, left_context,
    right_context``. Words are compared only within their own text, using window functions, so the
    cost is that of a sort.
    """
    words = words.withColumn("word", F.lower("mention"))
    words = lookup(words, vocabulary, "word", spread_by=["text_key", "place"])
    words = _with_run_aggregates(
        _with_run_positions(_with_context_flags(words)),
        size="max(position)",
        announced="bool_or(title OR introduced)",
        starts_given="bool_or(given AND position = 1)",
        has_thing="bool_or(thing)",
        has_capitals="bool_or(capitals)",
        has_verb="bool_or(personal)",
        least_word="min(word)",
        greatest_word="max(word)",
        ordinaries="count_if(ordinary AND NOT title)",
        late_ordinaries="count_if(ordinary AND position > 2)",
        run_gender="max(gender)",
    ).withColumn("plausible", F.expr("least_word != greatest_word AND NOT has_thing"))
    is_name = """announced OR starts_given AND size > 1
        OR plausible AND NOT has_capitals AND (ordinaries = 0 OR ordinaries < size AND has_verb)"""
    # Exclude the capitalised common words that follow a name in a headline.
    is_name_part = """position <= 2
        OR NOT thing AND (NOT ordinary OR NOT capitals AND late_ordinaries = 1)"""
    return words.withColumns(
        {
            "named": F.expr(f"NOT title AND ({is_name}) AND ({is_name_part})"),
            "gender": F.expr("if(position = 1 AND size > 1, run_gender, NULL)"),
        }
    )


def find_name_mentions(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``text_key, place, mention, gender`` for each word that is part of a person's name.

    ``words`` is the materialised output of :func:`flag_confident_names`. ``gender`` is inferred
    from the title before a given name, if any.
    """
    spread_by = ["text_key", "place"]
    known_names = words.filter("named").selectExpr("word", "true AS known").distinct()
    words = lookup(
        words, known_names, "word", "left", spread_by=spread_by, sized_like=vocabulary
    )
    words = _with_run_aggregates(
        words.filter("NOT title").fillna({"known": False}),
        knowns="count_if(known)",
        has_rare_name="bool_or(known AND NOT ordinary)",
        strangers="count_if(ordinary AND NOT known)",
    )
    is_inferred_name = """plausible AND (knowns = size OR NOT has_capitals
        AND (knowns > 0 AND strangers = 0 OR has_rare_name AND strangers = 1))"""
    words = words.withColumn("named", F.expr(f"named OR {is_inferred_name}"))

    is_standalone_name = f"""NOT (opens AND governs) AND (known AND {_IS_RARE}
        OR named_here AND (NOT ordinary OR NOT (opens OR capitals) OR personal))"""
    is_name_in_text = F.bool_or("named").over(Window.partitionBy("text_key", "word"))
    names = words.withColumn("named_here", is_name_in_text).filter(
        f"named OR {is_standalone_name}"
    )
    return names.select("text_key", "place", "mention", "gender")

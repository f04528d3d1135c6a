"""Reports over current notes: rule quality, term vocabulary, trends and funnel counts.

All inputs are current notes with lower-cased text (see ``notes.current_lower_notes``),
partitioned on ``doc_id``.  Per-note joins between derived frames therefore run
without an exchange, and the final group-bys use partial aggregation, so a hot
template, station or patient is pre-aggregated before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.text import is_blank
from mentionflow.functions.time import utc_year
from mentionflow.operators.instances import candidate_sentences, extract_instances, sentence_mentions
from mentionflow.operators.keywords import any_term
from mentionflow.operators.matching import any_rule_matches, match_documents
from mentionflow.operators.rules import Rule, rules_frame


def rule_hit_counts(current: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per valid rule: whole-note matches, notes with a match, and instances holding a mention."""
    spark = current.sparkSession
    whole = match_documents(current, rules).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n_matches"), F.count_distinct("doc_id").alias("n_notes")
    )
    mentions = sentence_mentions(candidate_sentences(current, rules), rules)
    inst = mentions.select("rule_id", "doc_id", "sent_idx").distinct().groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n_instances")
    )
    out = rules_frame(spark, rules).join(whole, "rule_id", "left").join(inst, "rule_id", "left")
    return out.select(
        F.col("rule_id").cast("int"), "category",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_matches", "n_notes", "n_instances")],
    )


def rule_overlaps(current: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rule pairs (a < b) whose whole-note matches coincide (n_same) or overlap (n_overlap).

    Two spans overlap when the later-starting one begins inside the other.  Each
    match is expanded into the positions it covers and joined to the start of the
    other matches on (doc_id, position): an equi-join whose size is linear in the
    matched characters, instead of pairing every two matches of a note.
    """
    m = match_documents(current, rules).select("doc_id", "rule_id", "begin", "end").where(F.col("end") >= F.col("begin"))
    cover = m.select(
        "doc_id", F.col("rule_id").alias("c_rule"), F.col("begin").alias("c_begin"), F.col("end").alias("c_end"),
        F.explode(F.sequence("begin", "end")).alias("pos"),
    )
    probe = m.select("doc_id", F.col("rule_id").alias("p_rule"), F.col("begin").alias("pos"), F.col("end").alias("p_end"))
    pairs = cover.join(probe, ["doc_id", "pos"]).where(
        (F.col("c_rule") != F.col("p_rule"))
        # the probe starts inside the cover; equal starts are counted once, from the lower rule
        & ((F.col("c_begin") < F.col("pos")) | (F.col("c_rule") < F.col("p_rule")))
    )
    same = (F.col("c_begin") == F.col("pos")) & (F.col("c_end") == F.col("p_end"))
    out = pairs.groupBy(
        F.least("c_rule", "p_rule").alias("rule_a"), F.greatest("c_rule", "p_rule").alias("rule_b")
    ).agg(F.count_if(same).alias("n_same"), F.count_if(~same).alias("n_overlap"))
    return out.select(
        F.col("rule_a").cast("int"), F.col("rule_b").cast("int"),
        F.col("n_same").cast("bigint"), F.col("n_overlap").cast("bigint"),
    )


def term_frequencies(current: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per trimmed term: mentions, instances, notes and patients (``current`` carries patient_id)."""
    mentions = sentence_mentions(candidate_sentences(current, rules, carry=["patient_id"]), rules, carry=["patient_id"])
    out = mentions.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.count_distinct("doc_id", "sent_idx").alias("n_instances"),
        F.count_distinct("doc_id").alias("n_notes"),
        F.count_distinct("patient_id").alias("n_patients"),
    )
    return out.select("term", *[F.col(c).cast("bigint") for c in ("n_mentions", "n_instances", "n_notes", "n_patients")])


def top_terms(frequencies: DataFrame, k: int = 20) -> DataFrame:
    """The k terms found in most notes, then most mentions, then by term; ranked from 1."""
    top = frequencies.orderBy(F.desc("n_notes"), F.desc("n_mentions"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("n_notes"), F.desc("n_mentions"), F.asc("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "n_notes", "n_mentions")


def approx_patients_by_term(current: DataFrame, rules: list[Rule], rsd: float = 0.01) -> DataFrame:
    """Per term: HyperLogLog++ estimate of distinct patients, and the exact mention count."""
    mentions = sentence_mentions(candidate_sentences(current, rules, carry=["patient_id"]), rules, carry=["patient_id"])
    out = mentions.groupBy("term").agg(
        F.approx_count_distinct("patient_id", rsd).alias("n_patients_approx"),
        F.count(F.lit(1)).alias("n_mentions"),
    )
    return out.select("term", F.col("n_patients_approx").cast("bigint"), F.col("n_mentions").cast("bigint"))


def approx_note_length_quantiles(current: DataFrame, rules: list[Rule],
                                 quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate length percentiles of all current notes and of the rule-matching ones.

    ``percentile_approx`` keeps a bounded sketch per group, merged across tasks, with
    rank error about 1/accuracy of the population.
    """
    # screened current notes carry the length of every text and keep only matching texts
    length = F.col("n_chars") if "n_chars" in current.columns else F.length("text")
    notes = current.where(length.isNotNull()).select(
        length.alias("length"), any_rule_matches(F.col("text"), rules).alias("m")
    )
    pops = notes.select(
        "length",
        F.explode(F.when(F.col("m"), F.array(F.lit("all"), F.lit("matching"))).otherwise(F.array(F.lit("all")))).alias("population"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = pops.groupBy("population").agg(
        F.percentile_approx("length", qs, accuracy).alias("values"), F.count(F.lit(1)).alias("n_notes")
    )
    return agg.select(
        "population", F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("length"))), "n_notes"
    ).select("population", F.col("q").cast("double"), F.col("length").cast("bigint"), F.col("n_notes").cast("bigint"))


def _instances_per_doc(current: DataFrame, rules: list[Rule]) -> DataFrame:
    return extract_instances(current, rules).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_inst"))


def mentions_by_template(current: DataFrame, templates: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per template_id (null is a group): notes, rule-matching notes, instances and their share."""
    per_note = current.select("doc_id", "template_id", any_rule_matches(F.col("text"), rules).alias("m"))
    joined = per_note.join(_instances_per_doc(current, rules), "doc_id", "left")
    agg = joined.groupBy("template_id").agg(
        F.count(F.lit(1)).alias("n_notes"),
        F.count_if("m").alias("n_matching"),
        F.coalesce(F.sum("n_inst"), F.lit(0)).alias("n_instances"),
    )
    titles = templates.select(F.col("template_id").alias("t_id"), "title")
    out = agg.join(titles, agg["template_id"] == titles["t_id"], "left")
    return out.select(
        "template_id", "title",
        F.col("n_notes").cast("bigint"), F.col("n_matching").cast("bigint"), F.col("n_instances").cast("bigint"),
        (F.col("n_matching") / F.col("n_notes")).cast("double").alias("share"),
    )


def mentions_by_year(current: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per UTC year of care: notes, matching notes, patients, matching patients and the note share."""
    per_note = current.select(
        utc_year(F.col("reference_ts"), current.sparkSession).alias("year"), "patient_id",
        any_rule_matches(F.col("text"), rules).alias("m"),
    )
    agg = per_note.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_notes"),
        F.count_if("m").alias("n_matching"),
        F.count_distinct("patient_id").alias("n_patients"),
        F.count_distinct(F.when(F.col("m"), F.col("patient_id"))).alias("n_patients_matching"),
    )
    return agg.select(
        "year", *[F.col(c).cast("bigint") for c in ("n_notes", "n_matching", "n_patients", "n_patients_matching")],
        (F.col("n_matching") / F.col("n_notes")).cast("double").alias("note_share"),
    )


def patient_first_mention(current: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per patient with a matching note: first and last time of care, the first note and the count."""
    matching = current.where(any_rule_matches(F.col("text"), rules))
    agg = matching.groupBy("patient_id").agg(
        F.min(F.struct("reference_ts", "doc_id")).alias("_first"),
        F.max("reference_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_notes"),
    )
    return agg.select(
        "patient_id", F.col("_first.reference_ts").alias("first_ts"), "last_ts",
        F.col("_first.doc_id").alias("first_doc_id"), F.col("n_notes").cast("bigint"),
    )


def station_mention_rates(current: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per station (null is a group): patients seen, patients with a matching note, and the rate."""
    per_note = current.select("station", "patient_id", any_rule_matches(F.col("text"), rules).alias("m"))
    agg = per_note.groupBy("station").agg(
        F.count_distinct("patient_id").alias("n_patients"),
        F.count_distinct(F.when(F.col("m"), F.col("patient_id"))).alias("n_patients_matching"),
    )
    return agg.select(
        "station", F.col("n_patients").cast("bigint"), F.col("n_patients_matching").cast("bigint"),
        (F.col("n_patients_matching") / F.col("n_patients")).cast("double").alias("rate"),
    )


FUNNEL_STAGES = ["all", "text", "keyword", "rule", "instance"]


def funnel_counts(current: DataFrame, terms: list[str], rules: list[Rule]) -> DataFrame:
    """Distinct notes surviving each nested stage: all, non-blank text, key term, rule, instance."""
    # flags precomputed for every version (screened current notes) win over the text
    s_text_col = F.col("s_text") if "s_text" in current.columns else ~is_blank(F.col("text"))
    s_kw_col = F.col("s_keyword") if "s_keyword" in current.columns else any_term(F.col("text"), terms)
    per_note = current.select(
        "doc_id",
        s_text_col.alias("s_text"),
        s_kw_col.alias("s_keyword"),
        any_rule_matches(F.col("text"), rules).alias("s_rule"),
    )
    flags = per_note.join(_instances_per_doc(current, rules), "doc_id", "left")
    s_text = F.col("s_text")
    s_kw = s_text & F.col("s_keyword")
    s_rule = s_kw & F.col("s_rule")
    s_inst = s_rule & F.col("n_inst").isNotNull()
    agg = flags.agg(
        F.count(F.lit(1)).alias("all"), F.count_if(s_text).alias("text"), F.count_if(s_kw).alias("keyword"),
        F.count_if(s_rule).alias("rule"), F.count_if(s_inst).alias("instance"),
    )
    stack = ", ".join(f"'{s}', {i + 1}, `{s}`" for i, s in enumerate(FUNNEL_STAGES))
    return agg.selectExpr(f"stack({len(FUNNEL_STAGES)}, {stack}) as (stage, stage_order, n_notes)").select(
        "stage", F.col("stage_order").cast("int"), F.col("n_notes").cast("bigint")
    )


def boundary_cut_notes(current: DataFrame, rules: list[Rule]) -> DataFrame:
    """Notes that match a rule as a whole but hold no mention inside a single sentence."""
    whole = match_documents(current, rules).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_matches"))
    with_mention = sentence_mentions(candidate_sentences(current, rules), rules).select("doc_id")
    out = whole.join(with_mention, "doc_id", "left_anti")
    return out.select("doc_id", F.col("n_matches").cast("bigint"))


def patient_usage_summary(scored: DataFrame, current: DataFrame,
                          classes: tuple[str, ...] = ("active-user", "usage-unknown", "non-user", "irrelevant",
                                                      "former-user")) -> DataFrame:
    """Per patient: the usage status of the latest scored mention and the scored mentions per class.

    ``scored`` holds (instance_id, doc_id, sent_idx, prediction) rows; ``current`` gives each
    note's patient_id and reference_ts.  The latest mention has the greatest time of care,
    then doc_id, then sentence number.  Both inputs stay partitioned on doc_id for the
    join; the per-patient aggregation is partial before its shuffle, so a patient with
    very many notes is pre-aggregated on every task.
    """
    notes = current.select("doc_id", "patient_id", "reference_ts")
    rows = scored.select("doc_id", "sent_idx", "prediction").join(notes, "doc_id")
    agg = rows.groupBy("patient_id").agg(
        F.max(F.struct("reference_ts", "doc_id", "sent_idx", "prediction")).alias("_last"),
        F.count(F.lit(1)).alias("n_scored"),
        *[F.count_if(F.col("prediction") == c).alias("n_" + c.replace("-", "_")) for c in classes],
    )
    return agg.select(
        "patient_id", F.col("_last.prediction").alias("latest_status"), F.col("_last.reference_ts").alias("latest_ts"),
        F.col("_last.doc_id").alias("latest_doc_id"), F.col("n_scored").cast("bigint"),
        *[F.col("n_" + c.replace("-", "_")).cast("bigint") for c in classes],
    )


def rule_category_counts(current: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per rule category: sentence mentions, instances (sentences) and notes holding one.

    Shows which kind of term (device noun, use verb, brand) drives the screening.
    Categories without a mention appear with zeros.
    """
    spark = current.sparkSession
    mentions = sentence_mentions(candidate_sentences(current, rules), rules)
    counts = mentions.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.count_distinct("doc_id", "sent_idx").alias("n_instances"),
        F.count_distinct("doc_id").alias("n_notes"),
    )
    cats = spark.createDataFrame(sorted({(r.category,) for r in rules}), "category string")
    out = cats.join(counts, "category", "left")
    return out.select(
        "category", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_mentions", "n_instances", "n_notes")]
    )


def usage_by_year(scored: DataFrame, current: DataFrame) -> DataFrame:
    """Per year of care and predicted usage class: scored instances, notes and patients.

    ``scored`` holds (doc_id, sent_idx, prediction) rows of classified instances;
    ``current`` gives each note's patient_id and reference_ts.
    """
    notes = current.select("doc_id", "patient_id", utc_year(F.col("reference_ts"), current.sparkSession).alias("year"))
    rows = scored.select("doc_id", "sent_idx", "prediction").join(notes, "doc_id")
    out = rows.groupBy("year", "prediction").agg(
        F.count(F.lit(1)).alias("n_instances"),
        F.count_distinct("doc_id").alias("n_notes"),
        F.count_distinct("patient_id").alias("n_patients"),
    )
    return out.select("year", "prediction", *[F.col(c).cast("bigint") for c in ("n_instances", "n_notes", "n_patients")])

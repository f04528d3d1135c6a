"""Named queries over a folder of input tables: each takes (spark, tables_dir) and returns a DataFrame.

The folder holds one Parquet file per table (notes, cohort, rule_lines, key_terms,
note_templates, run_log, examples, logits, model_labels, model_files,
model_runs).  These functions only wire tables to operators; the operators hold the logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators import (
    batches, evaluation, instances, keywords, matching, notes as notes_ops, reports, rules as rules_ops, scoring,
)
from mentionflow.functions.text import is_blank
from mentionflow.operators.sentences import split_sentences as _split_sentences
from mentionflow.sources.tables import Tables

PATIENT_COLUMNS = ["patient_id"]

# the exported classifier and encoder kept in the model_files table
STORED_MODEL = "ends_usage_small"


def _rules(t: Tables):
    """Valid rules of the folder's rule file, parsed once per query."""
    if "_rules" not in t.__dict__:
        t.__dict__["_rules"] = rules_ops.parse_rules(t.rule_lines)[0]
    return t.__dict__["_rules"]


def _current(t: Tables, columns: list[str] | None = None) -> DataFrame:
    """Current notes with every lower-cased text (for queries over all sentences)."""
    return notes_ops.current_lower_notes(t.notes, columns)


def _screened(t: Tables, columns: list[str] | None = None, derived: dict | None = None, keep=None,
              notes: DataFrame | None = None) -> DataFrame:
    """Current notes keeping only lower-cased texts that can hold a rule match (others are null)."""
    rules = _rules(t)
    keep = keep or (lambda text: matching.may_match_in_sentences(text, rules))
    return notes_ops.screened_current_notes(t.notes if notes is None else notes, keep, derived, columns)


# --- rules and key terms -------------------------------------------------------------

def load_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rules of the rule file: rule_id (line number), pattern, trimmed category."""
    return rules_ops.load_rules(Tables(spark, tables_dir).rule_lines)


def invalid_rule_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-file lines that give no usable rule, with the reason, to catch a bad rule pack early."""
    return rules_ops.invalid_rule_lines(Tables(spark, tables_dir).rule_lines)


def clean_key_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broad search terms trimmed, lower-cased and de-duplicated, blanks dropped."""
    return keywords.clean_key_terms(Tables(spark, tables_dir).key_terms)


def keyword_prefilter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes with a version containing a key term as a substring, and the terms found."""
    t = Tables(spark, tables_dir)
    return keywords.keyword_prefilter(notes_ops.spread_by_doc(t.notes), keywords.key_term_list(t.key_terms))


def keyword_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key term: current notes and patients containing it, and how many of those match a rule."""
    t = Tables(spark, tables_dir)
    terms, rules = keywords.key_term_list(t.key_terms), _rules(t)
    derived = {"found": lambda x: keywords.found_terms(x, terms), "rule_hit": lambda x: matching.any_rule_matches(x, rules)}
    cur = _screened(t, PATIENT_COLUMNS, derived=derived, keep=lambda x: F.lit(False))
    return keywords.keyword_hit_counts(cur, terms, rules)


def keyword_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current notes a rule matches but that hold no key term (what the cheap filter would drop)."""
    t = Tables(spark, tables_dir)
    terms, rules = keywords.key_term_list(t.key_terms), _rules(t)
    derived = {"missed_rules": lambda x: keywords.missed_rules(x, terms, rules)}
    return keywords.keyword_misses(_screened(t, derived=derived, keep=lambda x: F.lit(False)), terms, rules)


# --- notes ----------------------------------------------------------------------------

def normalize_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every notes row lower-cased exactly as matching sees it, with its code-point length."""
    return notes_ops.normalize_notes(Tables(spark, tables_dir).notes)


def current_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per note id (latest entry, then greatest text) and its number of distinct versions."""
    return notes_ops.current_notes(Tables(spark, tables_dir).notes, with_versions=True)


def conflicting_note_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Note ids carrying more than one distinct text, with their entry-time range."""
    return notes_ops.conflicting_note_versions(Tables(spark, tables_dir).notes)


def late_entry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year of care: rows, late and missing entry times, and the largest entry lag in days."""
    return notes_ops.late_entry_counts(Tables(spark, tables_dir).notes)


# --- matching, sentences and instances --------------------------------------------------

def regex_doc_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Note ids with a version matching a rule, and how many distinct rules hit."""
    t = Tables(spark, tables_dir)
    return matching.regex_doc_filter(notes_ops.spread_by_doc(t.notes), _rules(t))


def match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match of every rule in each current note, with code-point offsets."""
    t = Tables(spark, tables_dir)
    return matching.match_documents(_screened(t), _rules(t))


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered sentences of each current note with offsets that slice back into the note."""
    return _split_sentences(_current(Tables(spark, tables_dir)))


def match_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule matches inside each sentence, with note offsets and the trimmed term."""
    t = Tables(spark, tables_dir)
    rules = _rules(t)
    m = instances.sentence_mentions(instances.candidate_sentences(_screened(t), rules), rules)
    return m.select("doc_id", "sent_idx", "rule_id", "category", "begin", "end", "matched", "term")


def context_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each sentence holding a mention, one row per existing neighbour within one sentence."""
    t = Tables(spark, tables_dir)
    return instances.context_rows(_screened(t), _rules(t))


def instance_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instance: the earliest mention's span and rule, and the number of mentions."""
    t = Tables(spark, tables_dir)
    return instances.instance_spans(_screened(t), _rules(t))


def instance_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instance: the distinct trimmed terms, sorted and space-joined."""
    t = Tables(spark, tables_dir)
    return instances.instance_terms(_screened(t), _rules(t))


def instance_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instance: the context text of two sentences before and after it."""
    t = Tables(spark, tables_dir)
    return instances.instance_context(_screened(t), _rules(t), before=2, after=2)


def extract_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instances of current notes: id, earliest span, terms and the previous/matching/next sentences."""
    t = Tables(spark, tables_dir)
    return instances.extract_instances(_screened(t), _rules(t))


def boundary_cut_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes that match a rule as a whole but hold no mention inside a single sentence."""
    t = Tables(spark, tables_dir)
    return reports.boundary_cut_notes(_screened(t), _rules(t))


# --- reports ------------------------------------------------------------------------------

def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: whole-note matches, notes and instances, zeros included."""
    t = Tables(spark, tables_dir)
    return reports.rule_hit_counts(_screened(t), _rules(t))


def rule_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule pairs whose matches coincide or overlap in a note."""
    t = Tables(spark, tables_dir)
    return reports.rule_overlaps(_screened(t), _rules(t))


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matched term: mentions, instances, notes and patients."""
    t = Tables(spark, tables_dir)
    return reports.term_frequencies(_screened(t, PATIENT_COLUMNS), _rules(t))


def top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty terms found in most notes."""
    return reports.top_terms(term_frequencies(spark, tables_dir), 20)


def approx_patients_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: a HyperLogLog estimate of distinct patients and the exact mention count."""
    t = Tables(spark, tables_dir)
    return reports.approx_patients_by_term(_screened(t, PATIENT_COLUMNS), _rules(t))


def approx_note_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate length percentiles of all and of rule-matching current notes."""
    t = Tables(spark, tables_dir)
    return reports.approx_note_length_quantiles(_screened(t, derived={"n_chars": F.length}), _rules(t))


def mentions_by_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per note template: notes, matching notes, instances and the share of matching notes."""
    t = Tables(spark, tables_dir)
    return reports.mentions_by_template(_screened(t, ["template_id"]), t.note_templates, _rules(t))


def mentions_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year of care: notes and patients with a rule match, and the note share."""
    t = Tables(spark, tables_dir)
    return reports.mentions_by_year(_screened(t, ["patient_id", "reference_ts"]), _rules(t))


def patient_first_mention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient: first and last documented mention, the first note and the number of notes."""
    t = Tables(spark, tables_dir)
    return reports.patient_first_mention(_screened(t, ["patient_id", "reference_ts"]), _rules(t))


def station_mention_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per facility: patients seen and patients with a matching note."""
    t = Tables(spark, tables_dir)
    return reports.station_mention_rates(_screened(t, ["patient_id", "station"]), _rules(t))


def funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct notes surviving each screening stage: all, text, key term, rule, instance."""
    t = Tables(spark, tables_dir)
    terms, rules = keywords.key_term_list(t.key_terms), _rules(t)
    derived = {"s_text": lambda x: ~is_blank(x), "s_keyword": lambda x: keywords.any_term(x, terms)}

    def keep(x):
        return keywords.any_term(x, terms) & matching.may_match_in_sentences(x, rules)

    return reports.funnel_counts(_screened(t, derived=derived, keep=keep), terms, rules)


# --- batches and the work list ---------------------------------------------------------------

def plan_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-id batches of 10,000 from 1 with their distinct rows."""
    return batches.plan_batches(Tables(spark, tables_dir).cohort)


def pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned batches the ledger does not record as finished for the filter job."""
    t = Tables(spark, tables_dir)
    return batches.pending_batches(t.cohort, t.run_log, job="screen")


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: work-list notes that exist and those with a rule-matching version."""
    t = Tables(spark, tables_dir)
    return batches.batch_counts(t.cohort, notes_ops.spread_by_doc(t.notes), _rules(t))


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-matching work-list notes numbered from 1 in doc_id order."""
    t = Tables(spark, tables_dir)
    return batches.assign_row_ids(t.cohort, notes_ops.spread_by_doc(t.notes), _rules(t))


def cohort_range_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row-id range of the work list joined to lower-cased note texts, de-duplicated."""
    t = Tables(spark, tables_dir)
    return batches.cohort_range_read(t.cohort, t.notes, lo=1, hi=10001)


def cohort_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instances of the work list's current notes, with row id and batch."""
    t = Tables(spark, tables_dir)
    work_notes = notes_ops.restrict_to_ids(t.notes, t.cohort)
    return batches.cohort_instances(t.cohort, t.notes, _rules(t), current=_screened(t, notes=work_notes))


def stale_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished filter batches whose notes received a version after the batch was logged."""
    t = Tables(spark, tables_dir)
    return batches.stale_batches(t.cohort, t.notes, t.run_log, job="screen")


# --- classifier outputs -----------------------------------------------------------------------

def softmax_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Softmax class probabilities of every valid logits row."""
    t = Tables(spark, tables_dir)
    return scoring.softmax_scores(t.logits, t.model_labels)


def sigmoid_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-label logistic probabilities of every valid logits row."""
    t = Tables(spark, tables_dir)
    return scoring.sigmoid_scores(t.logits, t.model_labels)


def apply_activation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's configured activation applied to its valid logits rows."""
    t = Tables(spark, tables_dir)
    return scoring.apply_activation(t.logits, t.model_labels).drop("labels")


def all_class_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage-model predictions with one probability column per class."""
    t = Tables(spark, tables_dir)
    return scoring.all_class_scores(scoring.apply_activation(t.logits, t.model_labels))


def top_class_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best label and score of every valid logits row."""
    t = Tables(spark, tables_dir)
    return scoring.top_class_score(scoring.apply_activation(t.logits, t.model_labels))


def invalid_logits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logits rows that cannot be scored, with the reason."""
    t = Tables(spark, tables_dir)
    return scoring.invalid_logits(t.logits, t.model_labels)


def prediction_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and label: predictions and their share."""
    t = Tables(spark, tables_dir)
    return scoring.prediction_class_counts(t.logits, t.model_labels)


# --- annotated examples and model comparison ---------------------------------------------------

def gold_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean majority label and representative annotation per instance."""
    return evaluation.gold_labels(Tables(spark, tables_dir).examples).drop("context")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, feature set and class: precision, recall, F1 and support."""
    t = Tables(spark, tables_dir)
    return evaluation.compare_models(t.model_runs, t.examples)


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and feature set: gold label against predicted label counts."""
    t = Tables(spark, tables_dir)
    return evaluation.confusion_counts(t.model_runs, t.examples)


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and feature-set pairs ranked by macro F1."""
    t = Tables(spark, tables_dir)
    return evaluation.model_leaderboard(t.model_runs, t.examples)


def ensemble_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted mean of two models' class probabilities and its prediction."""
    return evaluation.ensemble_scores(Tables(spark, tables_dir).model_runs, weight=0.5)


# --- features and classifiers --------------------------------------------------------------------

def _gold(t: Tables) -> DataFrame:
    return evaluation.gold_labels(t.examples)


def tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of every token of every gold instance's context."""
    from mentionflow.operators.features import tfidf_features as tfidf

    return tfidf(_gold(Tables(spark, tables_dir)))


def word2vec_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean learned word vector of each gold instance's context."""
    from mentionflow.operators.features import word2vec_features as w2v

    return w2v(_gold(Tables(spark, tables_dir)))


def encoder_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vector of each gold instance's context from the stored encoder."""
    from mentionflow.operators.features import encoder_features as enc
    from mentionflow.operators.inference import stored_model

    t = Tables(spark, tables_dir)
    return enc(_gold(t), stored_model(t.model_files, STORED_MODEL))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embedding plus one-hot term and template blocks of each gold instance."""
    from mentionflow.operators.features import assemble_features as assemble

    return assemble(_gold(Tables(spark, tables_dir)), "embedding_term_template")


def svm_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-against-rest linear SVMs on assembled features, predicting held-out instances."""
    from mentionflow.operators.training import svm_classifier as svm

    return svm(_gold(Tables(spark, tables_dir)), "embedding_term_template")


def tfidf_svm_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-against-rest linear SVMs on TF-IDF features, predicting held-out instances."""
    from mentionflow.operators.training import tfidf_svm_classifier as svm

    return svm(_gold(Tables(spark, tables_dir)))


def mlp_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A network with one hidden layer of 200 units on assembled features, predicting held-out instances."""
    from mentionflow.operators.training import mlp_classifier as mlp

    return mlp(_gold(Tables(spark, tables_dir)), "embedding_term_template")


def train_compared_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of all compared models and feature sets, trained in one run; also writes their metrics."""
    from mentionflow.operators import comparison
    from mentionflow.operators.inference import stored_model
    from mentionflow.session import new_work_path

    t = Tables(spark, tables_dir)
    return comparison.train_compared_models(_gold(t), stored_model(t.model_files, STORED_MODEL),
                                            new_work_path(spark, "model-predictions"), new_work_path(spark, "model-metrics"))


# --- jobs: batch runs, sinks, the funnel and classifier scoring ------------------------------------

def filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resumable filter job over the work list; returns the matched ids it wrote."""
    from mentionflow.plans.filter_job import run_filter_job
    from mentionflow.session import new_work_path
    from mentionflow.sources.ledger import seed_ledger

    t = Tables(spark, tables_dir)
    ledger, out = new_work_path(spark, "screen-ledger"), new_work_path(spark, "matched-ids")
    seed_ledger(t.run_log, ledger)
    return run_filter_job(spark, t.cohort, t.notes, t.rule_lines, ledger, out)


def write_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction sink fed by the usage model's stored scores; returns the rows it wrote."""
    from mentionflow.plans.predict_job import run_predict_job, stored_scores
    from mentionflow.session import new_work_path

    t = Tables(spark, tables_dir)
    scores = scoring.all_class_scores(scoring.apply_activation(t.logits, t.model_labels))
    ledger, out = new_work_path(spark, "classify-ledger"), new_work_path(spark, "predictions")
    return run_predict_job(spark, t.cohort, t.notes, t.rule_lines, stored_scores(scores, "ends_usage_v3"), ledger, out)


def _stored_classifier(t: Tables):
    """The step that scores instances with the stored classifier."""
    from mentionflow.operators.inference import stored_model
    from mentionflow.plans.predict_job import model_scores

    return model_scores(stored_model(t.model_files, STORED_MODEL))


def predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered cohort notes numbered from 1, then instances scored by the stored classifier."""
    from mentionflow.plans.predict_job import run_predict_job
    from mentionflow.session import new_work_path

    t = Tables(spark, tables_dir)
    rules = _rules(t)
    work = batches.assign_row_ids(t.cohort, notes_ops.spread_by_doc(t.notes), rules)
    ledger, out = new_work_path(spark, "classify-ledger"), new_work_path(spark, "predictions")
    return run_predict_job(spark, work, t.notes, t.rule_lines, _stored_classifier(t), ledger, out)


def funnel_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key-term, rule and extraction funnel written as an instance table."""
    from mentionflow.plans.funnel import write_funnel_instances
    from mentionflow.session import new_work_path
    from mentionflow.sources.tables import table_path

    return write_funnel_instances(
        spark, table_path(tables_dir, "notes"), table_path(tables_dir, "key_terms"),
        table_path(tables_dir, "rule_lines"), new_work_path(spark, "funnel-instances"))


def end_to_end_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole funnel with scoring: label and class probabilities per instance."""
    from mentionflow.plans.funnel import end_to_end_predictions as e2e

    t = Tables(spark, tables_dir)
    scored = e2e(t.notes, t.key_terms, t.rule_lines, _stored_classifier(t))
    keep = ["instance_id", "doc_id", "span_start", "span_end", "term", "prediction"]
    return scored.select(*keep, *[c for c in scored.columns if c.startswith("prob_")])


def _contexts(t: Tables) -> DataFrame:
    return instances.extract_instances(_screened(t), _rules(t)).select("instance_id", "context")


def score_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw logits of the stored classifier for every instance context."""
    from mentionflow.operators.inference import stored_model

    t = Tables(spark, tables_dir)
    return stored_model(t.model_files, STORED_MODEL).logits(_contexts(t)).select("instance_id", "logits")


def onnx_usage_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage label and class probabilities of every instance context from the stored classifier."""
    from mentionflow.operators.inference import label_scores, stored_model

    t = Tables(spark, tables_dir)
    model = stored_model(t.model_files, STORED_MODEL)
    scored = label_scores(model.logits(_contexts(t)), model.labels)
    return scored.select("instance_id", "prediction", *[scoring.prob_column(c) for c in model.labels])


def tokenize_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of each instance context for the stored classifier, truncated as its tokenizer defines."""
    from mentionflow.operators.inference import stored_model, tokenize_contexts as tok

    t = Tables(spark, tables_dir)
    out = tok(_contexts(t), stored_model(t.model_files, STORED_MODEL).tokenizer_spec, 0)
    return out.select("instance_id", "input_ids", F.size("input_ids").cast("int").alias("n_tokens"))


# --- streaming and incremental runs ---------------------------------------------------------------

def stream_rule_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming rule filter over arriving notes: matching ids and their first entry time."""
    from mentionflow.session import new_work_path
    from mentionflow.streaming import jobs

    ids, first = new_work_path(spark, "matched-ids"), new_work_path(spark, "first-entry")
    ckpt = new_work_path(spark, "rule-filter-ckpt")
    stream = jobs.read_note_stream(spark, tables_dir, file_glob="notes.parquet")
    jobs.run_to_end(jobs.start_rule_filter(stream, _rules(Tables(spark, tables_dir)), ids, first, ckpt))
    return jobs.matching_ids(spark, ids, first)


def stream_mentions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming daily counts of notes and matching notes; late rows update their day."""
    from mentionflow.session import new_work_path
    from mentionflow.streaming import jobs

    out, ckpt = new_work_path(spark, "day-notes"), new_work_path(spark, "day-notes-ckpt")
    stream = jobs.read_note_stream(spark, tables_dir, file_glob="notes.parquet")
    jobs.run_to_end(jobs.start_mentions_by_day(stream, _rules(Tables(spark, tables_dir)), out, ckpt))
    return jobs.daily_counts(spark, out)


def stream_extract_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming instance table kept current as newer note versions arrive."""
    from mentionflow.session import new_work_path
    from mentionflow.streaming import jobs
    from mentionflow.streaming.upsert import InstanceTable

    table, ckpt = new_work_path(spark, "instances"), new_work_path(spark, "instances-ckpt")
    stream = jobs.read_note_stream(spark, tables_dir, file_glob="notes.parquet")
    arrived = lambda session: Tables(session, tables_dir).notes
    jobs.run_to_end(jobs.start_extract_instances(stream, _rules(Tables(spark, tables_dir)), table, ckpt, arrived))
    return InstanceTable(spark, table).instances()


def incremental_instance_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instance table from a first load up to a cutoff plus a merge of later entries."""
    import datetime as dt

    from mentionflow.plans.incremental import incremental_instances
    from mentionflow.session import new_work_path

    t = Tables(spark, tables_dir)
    cutoff = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    return incremental_instances(spark, t.notes, _rules(t), cutoff, new_work_path(spark, "instances"))


def patient_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest usage status per patient from the usage model's scores of every current note's instances."""
    t = Tables(spark, tables_dir)
    cur = _screened(t, ["patient_id", "reference_ts"])
    inst = instances.extract_instances(cur, _rules(t))
    scores = scoring.all_class_scores(scoring.apply_activation(t.logits, t.model_labels))
    # an instance scored more than once counts once, with its surest prediction
    surest = F.struct(F.greatest(*[scoring.prob_column(c) for c in scoring.USAGE_CLASSES]), "prediction")
    usage = scores.where(F.col("model_name") == "ends_usage_v3").groupBy("instance_id").agg(
        F.max_by("prediction", surest).alias("prediction"))
    return reports.patient_usage_summary(inst.join(usage, "instance_id"), cur)


def rule_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule category: mentions, instances and notes, zeros included."""
    t = Tables(spark, tables_dir)
    return reports.rule_category_counts(_screened(t), _rules(t))


def usage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year of care and predicted usage class (stored classifier): instances, notes, patients."""
    t = Tables(spark, tables_dir)
    cur = _screened(t, ["patient_id", "reference_ts"])
    inst = instances.extract_instances(cur, _rules(t))
    scored = _stored_classifier(t)(inst.select("instance_id", "doc_id", "sent_idx", "context"))
    return reports.usage_by_year(scored, cur)


# --- words, spelling and patients -----------------------------------------------------------------

def _written_index(spark: SparkSession, t: Tables) -> DataFrame:
    from mentionflow.operators import word_index
    from mentionflow.session import new_work_path

    path = new_work_path(spark, "word-index")
    word_index.write_index(_current(t), path)
    return word_index.read_index(spark, path)


def fulltext_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full-text index of current notes, written by word: the notes that hold each word, with its positions."""
    return _written_index(spark, Tables(spark, tables_dir)).select("word", "doc_id", "positions")


def spelling_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words one typing error away from a known term word that no rule catches, with their notes and patients."""
    from mentionflow.operators import spelling

    t = Tables(spark, tables_dir)
    patients = _screened(t, PATIENT_COLUMNS, keep=lambda text: F.lit(False)).select("doc_id", "patient_id")
    return spelling.spelling_candidates(_written_index(spark, t), patients, term_frequencies(spark, tables_dir), _rules(t))


def patient_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient, each distinct sentence with a mention, when it was first written and how many notes repeat it."""
    from mentionflow.operators import patients

    t = Tables(spark, tables_dir)
    return patients.patient_evidence(_screened(t, ["patient_id", "reference_ts"]), _rules(t))


def patient_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every documented change of a patient's usage status, from notes to labels of the stored classifier."""
    from mentionflow.operators import patients

    t = Tables(spark, tables_dir)
    found = instances.extract_instances(_screened(t, ["patient_id", "reference_ts"]), _rules(t), carry=["patient_id", "reference_ts"])
    return patients.status_history(_stored_classifier(t)(found))


def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of annotators: shared instances, equal labels and Cohen's kappa."""
    return evaluation.annotator_agreement(Tables(spark, tables_dir).examples)

"""What the notes say about each patient: distinct evidence, and changes of usage status over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.text import instance_id
from mentionflow.operators.instances import candidate_sentences
from mentionflow.operators.matching import any_rule_matches
from mentionflow.operators.rules import Rule

# predictions that say nothing about the patient's own status
NO_STATUS = ["usage-unknown", "irrelevant"]


def patient_evidence(current: DataFrame, rules: list[Rule]) -> DataFrame:
    """Each distinct sentence with a mention per patient: in how many notes it stands, and when it was first and last written.

    ``current``: doc_id, text, patient_id, reference_ts.  Runs of white space count as one space, so that copied text is
    recognised; the first instance is the one with the smallest reference_ts, then doc_id, then sentence number.
    """
    sentences = candidate_sentences(current, rules, carry=["patient_id", "reference_ts"]).where(any_rule_matches(F.col("sentence"), rules))
    return (
        sentences.withColumn("place", F.struct("reference_ts", "doc_id", "sent_idx"))
        .groupBy("patient_id", F.regexp_replace("sentence", "[ \t\r\n]+", " ").alias("sentence"))
        .agg(F.count_distinct("doc_id").alias("n_notes"), F.min("reference_ts").alias("first_ts"), F.max("reference_ts").alias("last_ts"),
             F.min("place").alias("first"))
        .select("patient_id", "sentence", "n_notes", "first_ts", "last_ts",
                instance_id(F.col("first.doc_id"), F.col("first.sent_idx")).alias("first_instance_id"))
    )


def status_history(predicted: DataFrame) -> DataFrame:
    """A patient's first documented status and every change of it: patient_id, changed_ts, instance_id, from_status, to_status.

    ``predicted``: instance_id, doc_id, sent_idx, patient_id, reference_ts, prediction.  Instances follow one another by
    reference_ts, doc_id and sentence number; those without a status of the patient are left out.
    """
    in_order = Window.partitionBy("patient_id").orderBy("reference_ts", "doc_id", "sent_idx")
    return (
        predicted.where(~F.col("prediction").isin(*NO_STATUS)).withColumn("from_status", F.lag("prediction").over(in_order))
        .where(~F.col("prediction").eqNullSafe(F.col("from_status")))
        .select("patient_id", F.col("reference_ts").alias("changed_ts"), "instance_id", "from_status", F.col("prediction").alias("to_status"))
    )

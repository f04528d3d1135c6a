"""SQL statements, one per ``.sql`` file in ``operators/sql``, stating some query results in plain SQL.

They run on DuckDB over the same tables (registered as views under their names) and
serve as independent checks of the Spark operators.
"""

from __future__ import annotations

from importlib import resources

# query name -> statement file
STATEMENT_FILES = {
    "plan_batches": "planned_batches.sql",
    "pending_batches": "unfinished_screen_batches.sql",
    "late_entry_counts": "late_entries_by_year.sql",
    "conflicting_note_versions": "note_ids_with_several_texts.sql",
    "clean_key_terms": "cleaned_key_terms.sql",
    "invalid_logits": "unscorable_logits.sql",
    "current_notes": "current_note_versions.sql",
    "softmax_scores": "valid_logits_softmax.sql",
    "sigmoid_scores": "valid_logits_sigmoid.sql",
    "top_class_score": "best_label_per_logits_row.sql",
    "gold_labels": "resolved_gold_labels.sql",
    "confusion_counts": "confusion_of_stored_predictions.sql",
    "apply_activation": "model_activation_scores.sql",
    "all_class_scores": "usage_class_probabilities.sql",
    "prediction_class_counts": "predicted_label_shares.sql",
    "ensemble_scores": "two_model_mean_scores.sql",
}


def statement(file_name: str) -> str:
    return resources.files("mentionflow.operators").joinpath("sql", file_name).read_text()


def statements() -> dict[str, str]:
    return {name: statement(f) for name, f in STATEMENT_FILES.items()}

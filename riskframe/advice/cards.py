"""Build the dashboard's advice cards for each audience."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from riskframe.advice.parsing import decode_documents, explode_sections
from riskframe.operators.lookup import lookup_join
from riskframe.operators.ranking import get_latest_rows
from riskframe.operators.rows import OVERALL


def get_latest_cards(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the sections of the latest document that contains advice, for each audience.

    Ranking uses only ids and timestamps. The few selected documents are then looked up and parsed
    again, which is far cheaper than shuffling the text of every document.
    """
    order_cols = ["stored_at", "response_id"]
    key_cols = ["request_id", *order_cols]
    with_advice = explode_sections(decode_documents(documents), key_cols).select(
        *key_cols
    )
    audiences = requests.select(
        "request_id", coalesce("group_key", lit(OVERALL)).alias("group_key")
    ).dropDuplicates(["request_id"])
    candidates = get_latest_rows(with_advice, ["request_id"], order_cols).join(
        audiences, "request_id"
    )
    latest_ids = get_latest_rows(candidates, ["group_key"], order_cols).select(
        "group_key", "response_id"
    )
    latest_docs = decode_documents(lookup_join(documents, latest_ids, ["response_id"]))
    cards = explode_sections(latest_docs, ["group_key", "response_id"])
    return cards.select(
        "group_key", "section_order", "section", "response_id", "entries"
    )

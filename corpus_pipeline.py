"""From raw documents to a mixed, masked and encoded training corpus.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and
returns the documents that the next one works on; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helpdesk_lake.llm.bpe import encode_documents
from helpdesk_lake.llm.disclosure import mask_personal_data
from helpdesk_lake.llm.mixing import repeat_to_mix
from helpdesk_lake.llm.near_duplicates import keep_one_of_each
from helpdesk_lake.llm.quality import keep_good
from helpdesk_lake.llm.storage import read_table, stored

STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("source mix", repeat_to_mix),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

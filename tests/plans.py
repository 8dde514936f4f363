"""Reading physical plans through the public EXPLAIN statement."""

import uuid


def plan_text(spark, df) -> str:
    name = f"plan_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(name)
    try:
        return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").first()[0]
    finally:
        spark.catalog.dropTempView(name)

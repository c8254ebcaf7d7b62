"""DataFrame helpers and synthetic text generation for the corpus tests."""

import os
import random

import duckdb
import pyarrow.parquet as pq

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni ma mi".split(),
    "bb": "sch ung ber lich ü ö ver pf keit ge".split(),
    "cc": "да ло ми ру ск ть но ве жи ра".split(),
}


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def make_texts_df(spark, texts):
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: row[key])


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(data_dir, table_name, query):
    connection = duckdb.connect()
    connection.register(
        table_name, pq.read_table(os.path.join(data_dir, f"{table_name}.parquet"))
    )
    return connection.sql(query).to_arrow_table()

"""Reading post files in CSV form."""

from __future__ import annotations

from marketlens.plans.ingest import csv_corpus_ingest


def test_paths_with_other_column_orders_and_missing_files(spark, tmp_path):
    # Post texts made up for this test.
    (tmp_path / "a.csv").write_text('id,seq,text\n1,2,"later copy of one"\n1,1,"  first copy, of one "\n2,3,short\n')
    (tmp_path / "b.csv").write_text('text,id,seq\n"other ""column"" order",3,4\n,4,5\n')
    paths = [str(tmp_path / name) for name in ("a.csv", "b.csv", "missing.csv", "none*.csv")]
    got = {r["id"]: (r["seq"], r["text"]) for r in csv_corpus_ingest(spark, "", paths).collect()}
    assert got == {"1": ("1", "first copy, of one"), "3": ("4", 'other "column" order')}


def test_no_matching_path_gives_no_rows(spark, tmp_path):
    assert csv_corpus_ingest(spark, "", [str(tmp_path / "none*.csv")]).count() == 0


def test_stored_posts_survive_the_export(spark, sf0001):
    posts = spark.read.parquet(f"{sf0001}/posts.parquet")
    wanted = {r["id"] for r in posts.where("length(regexp_replace(text, '\\\\s', '')) >= 6 and id is not null").select("id").distinct().collect()}
    got = [r["id"] for r in csv_corpus_ingest(spark, sf0001).select("id").collect()]
    assert len(got) == len(set(got)) and wanted <= set(got)

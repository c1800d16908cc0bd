"""Searching a folder of text files and importing traffic logs. All texts and log lines are made up."""

from __future__ import annotations

import os
import re

from tidewater.plans import folders


def fill(folder, files):
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)


def hits(df):
    return {r.file: r.hits for r in df.collect()}


def test_search_answers_from_the_index_alone(spark, scratch):
    fill(f"{scratch}/texts", {
        "1.txt": "what is it\r\nit is", "2.txt": "What is it", "3.txt": "it, what is", "4.txt": "",
        "5.txt": "is\tit what it it", "6.txt": "what is it\r\nit is", "7.txt": "café what  is it"})
    index = f"{scratch}/index"
    found = folders.search_text_folder_job(spark, f"{scratch}/texts", index_path=index)
    assert hits(found) == {"1.txt": 5, "6.txt": 5, "7.txt": 3}
    again = folders.files_with_words(spark, index, "it  is it what")
    assert hits(again) == hits(found)
    assert hits(folders.files_with_words(spark, index, "café")) == {"7.txt": 1}
    assert hits(folders.files_with_words(spark, index, "cafe")) == hits(folders.files_with_words(spark, index, " ")) == {}
    read = again.inputFiles()
    assert read and all("/index/" in f for f in read)
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "part" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_the_index_shuffles_each_word_once(spark):
    rows = [("a.txt", "what is it is"), ("b.txt", None), ("a.txt", "it  is"), ("c.txt", ""), (None, "it")]
    index = folders.word_index(spark.createDataFrame(rows, "file string, text string"))
    counted = {(r.word, r.file): r.tf for r in index.collect()}
    assert counted == {("what", "a.txt"): 1, ("is", "a.txt"): 3, ("it", "a.txt"): 2, ("it", None): 1}
    plan = index._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    shuffles = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert shuffles == ["part", "file"], plan


def line(up="10", down="20", n=11):
    return "\t".join(["1709251200000", "13800000000", "m", "ip", "", "", "1", "2", up, down, "200"][:n])


def test_every_line_of_every_file_is_loaded_or_rejected(spark, scratch):
    big = str(2 ** 40)
    fill(f"{scratch}/logs", {
        "a.log": "\n".join([line(), line(), "", line(up="-"), line(n=9), line() + "\r", line(up=big), ""]),
        "b.log": f"\n\n{line(down='1234.0')}\n{line(n=10)}\r\n{line(up='9' * 20)}\n",
        "c.log": line(n=10)})
    stored = folders.import_traffic_folder(spark, f"{scratch}/logs", f"{scratch}/out")
    got = {r.file: tuple(r)[1:] for r in folders.import_report(stored).collect()}
    # The carriage return belongs to the last field: harmless in the status, not in the download.
    assert got == {"a.log": (7, 4, 3, 30 + 2 ** 40, 80), "b.log": (5, 0, 5, 0, 0), "c.log": (1, 1, 0, 10, 20)}
    rejected = {(r.file, r.line) for r in stored.where("outcome = 'rejected'").collect()}
    assert ("b.log", line(n=10) + "\r") in rejected and ("a.log", "") in rejected
    assert {r.status for r in stored.where("file = 'a.log' AND outcome = 'loaded'").collect()} == {"200"}
    assert spark.sql(r"SELECT good_traffic_line('a\tb'), good_traffic_line(NULL)").first()[:] == (False, False)


def test_small_files_share_tasks(spark, scratch):
    fill(f"{scratch}/texts", {f"{n}.txt": "what is it" for n in range(400)})
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    with folders.many_small_files(spark):
        assert folders.scan_whole_files(spark, f"{scratch}/texts").rdd.getNumPartitions() <= 5
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before

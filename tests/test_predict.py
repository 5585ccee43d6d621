from collections import Counter

from pyspark.sql import functions as F

from theftstar.operators import predict


def test_model_matches_brute_force(spark):
    # Made-up reports: titles with known manufacturers.
    rows = [("2017 Norco Storm", 1, "Norco"), ("Norco Storm 2", 2, "Norco"),
            ("Norco Indie", 3, "Norco"), ("Norco Indie", 4, "Other"),
            ("All City Nature", 5, "All City"), ("All City Space", 6, "All City"),
            ("all  city x", 7, "Acme"), ("Solo", 8, "Solo")]
    reports = spark.createDataFrame(rows, "title string, occurred_at long, manufacturer_name string")
    model = {(r["prefix"]): (r["predicted_manufacturer"], r["support"])
             for r in predict.learn_title_model(reports).collect()}
    brute = {}
    for title, _, maker in rows:
        words = title.split(" ")
        if words and words[0].isdigit() and words[0].isascii():
            words = words[1:]
        prefixes = {" ".join(words[:n]).strip().lower() for n in range(1, len(words) + 1)}
        for prefix in prefixes - {""}:
            brute.setdefault(prefix, Counter())[maker] += 1
    expected = {}
    for prefix, counts in brute.items():
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        expected[prefix] = (top, sum(counts.values()))
    assert model == expected

    unknown = spark.createDataFrame([("a", 0, "Norco Storm Deluxe"), ("b", 1, "Zed 1")],
                                    "landed_file string, position int, title string")
    got = {r["landed_file"]: r for r in predict.predict_manufacturer(
        unknown, predict.learn_title_model(reports), ["landed_file", "position"]).collect()}
    assert got["a"]["predicted_manufacturer"] == "Norco" and got["a"]["prefix"] == "norco storm"
    assert got["b"]["predicted_manufacturer"] is None


def test_holdout_accuracy_counts(spark):
    rows = [(f"Norco M{i}", i, "Norco") for i in range(40)] + \
           [(f"Rocky R{i}", 100 + i, "Rocky") for i in range(40)]
    reports = spark.createDataFrame(rows, "title string, occurred_at long, manufacturer_name string")
    r = predict.holdout_accuracy(reports).first()
    assert r["held_out"] == predict.holdout_split(reports)[1].count()
    assert r["correct"] == r["predicted"] == r["held_out"]

import math
import random
import re

from theftstar.llm.licenses import TEMPLATES, scan_licences

FILES = [
    ("a/LICENSE", "Released under the MIT License."),
    ("a/LICENSE.old", "an older file"),
    ("a/b/c/x.py", "no notice\nhere"),
    ("a/b/LICENSE", "nothing to read"),
    ("a/b/d/COPYING", "x\nThis work is licensed under the GNU General Public License, version 3.\n" + "word " * 60_000),
    ("a/b/d/e/y.py", None), ("a/b/d/e/y.py", None),
    ("a/b/d/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
    ("ab/x.py", ""), ("top.py", "the license of the version is free"), (None, "Licensed under CC BY-NC 4.0."), (None, None),
]


def test_notices_and_nearest_folders(spark):
    files = spark.createDataFrame([(*f, "x", 1.0) for f in FILES], "path string, text string, licence string, score double")
    found = scan_licences(spark, files)
    assert "Python" not in found._jdf.queryExecution().toString()
    got = sorted(((r.path, r.licence, r.source) for r in found.collect()), key=str)
    want = [("a/LICENSE", "MIT", "a/LICENSE"), ("a/LICENSE.old", "MIT", "a"), ("a/b/c/x.py", "MIT", "a"), ("a/b/LICENSE", "MIT", "a"),
            ("a/b/d/COPYING", "GPL-3.0", "a/b/d/COPYING"), ("a/b/d/e/y.py", "GPL-3.0", "a/b/d"), ("a/b/d/e/y.py", "GPL-3.0", "a/b/d"),
            ("a/b/d/z.py", "Apache-2.0", "a/b/d/z.py"), ("ab/x.py", None, None), ("top.py", None, None),
            (None, "CC-BY-NC-4.0", None), (None, None, None)]
    assert got == sorted(want, key=str)


def test_every_template_finds_itself(spark):
    files = spark.createDataFrame([(f"{i}/x", f"before\n  {text}\nafter") for i, (_, text) in enumerate(TEMPLATES)], "path string, text string")
    found = {r.path: r.licence for r in scan_licences(spark, files).collect()}
    assert found == {f"{i}/x": name for i, (name, _) in enumerate(TEMPLATES)}
    assert scan_licences(spark, files.limit(0)).count() == 0


#: File headers as they usually stand in source files.
HEADERS = {
    "GPL-3.0": """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "BSD-3-Clause": """
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:""",
    "MIT": """
// Permission is hereby granted, free of charge, to any person obtaining
// a copy of this software and associated documentation files (the
// "Software"), to deal in the Software without restriction""",
    "Apache-2.0": """
   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.""",
}


def test_headers_wrapped_over_lines_and_inside_long_lines(spark):
    prose = "some words of a story about rain " * 40
    rows = [(f"{name}/{n}", text) for name, header in HEADERS.items()
            for n, text in enumerate([header, prose + header + "\n" + prose, prose + " ".join(header.split()) + " " + prose])]
    files = spark.createDataFrame(rows + [(f"none/{i}", prose) for i in range(20)], "path string, text string")
    found = {r.path: r.licence for r in scan_licences(spark, files).collect()}
    assert found == {path: path.split("/")[0] for path, _ in rows} | {f"none/{i}": None for i in range(20)}


def test_scores_equal_the_best_cosine_of_all_runs_of_words(spark):
    pick = random.Random(3)
    words = lambda text: re.findall("[a-z0-9]+", text.lower())
    texts = []
    for _ in range(60):
        own = words(pick.choice(TEMPLATES)[1])
        for _ in range(pick.choice([0, 0, 1, 2, 4])):
            own[pick.randrange(len(own))] = pick.choice(["rain", "story", "the", "license"])
        texts.append(" ".join(["rain"] * pick.choice([0, 3, 50]) + own + ["story"] * pick.choice([0, 3, 50])))
    known = {w for _, text in TEMPLATES for w in words(text)}
    held = [set(words(t)) for t in texts]
    weight = {w: 1 + math.log((len(texts) + 1) / (sum(w in h for h in held) + 1)) for w in known}

    def cosine(a, b):
        square = lambda run: sum((run.count(w) * weight[w]) ** 2 if w in known else run.count(w) for w in set(run))
        return sum(a.count(w) * b.count(w) * weight[w] ** 2 for w in set(b)) / math.sqrt(square(a) * square(b))

    files = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, text string")
    found = {int(r.path): r for r in scan_licences(spark, files).collect()}
    for i, text in enumerate(texts):
        own = words(text)
        best = max((cosine(own[s:s + len(t)], t), name) for name, t in ((n, words(t)) for n, t in TEMPLATES)
                   for s in range(max(len(own) - len(t), 0) + 1))
        if best[0] < 0.75:
            assert found[i].licence is None
        else:
            assert found[i].licence == best[1] and abs(found[i].score - best[0]) < 1e-6

"""The canonical UUID expression against a plain restatement of the rule,
on generated spellings: valid ones in every case and hyphen form, and
near misses."""

import random
import re
import string

from pyspark.sql import functions as F

from tidemark.functions import canonical_uuid

HEX = "0123456789abcdef"


def expected(text):
    if text is None:
        return None
    bare = re.fullmatch(r"[0-9a-fA-F]{32}", text)
    dashed = re.fullmatch(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", text)
    if not (bare or dashed):
        return None
    h = text.replace("-", "").lower()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def spellings(rng, n):
    out = [None, "", "None", "n/a", "abc"]
    for _ in range(n):
        h = "".join(rng.choice(HEX) for _ in range(32))
        dashed = f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
        form = rng.choice([h, dashed, dashed.upper(), h.upper(), "{" + dashed + "}", dashed[:-1],
                           dashed + "0", h[:8] + "-" + h[8:], dashed.replace("-", "_"), " " + dashed,
                           dashed[:9] + "g" + dashed[10:]])
        if rng.random() < 0.2:
            form = "".join(rng.choice(string.printable) for _ in range(rng.randint(0, 40)))
        out.append(form)
    return out


def test_canonical_uuid_matches_rule(spark):
    rng = random.Random(5)
    values = spellings(rng, 3000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.c for r in df.select("i", canonical_uuid(F.col("v")).alias("c")).collect()}
    mismatches = [(values[i], got[i]) for i in range(len(values)) if got[i] != expected(values[i])]
    assert not mismatches, mismatches[:5]

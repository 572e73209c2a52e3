"""Small corpora for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns whose names an operator may use itself.
CLASHING = {"id": 1, "shard": "x", "slot": 2, "length": 3, "block": 4, "kept": "y", "label": 5, "rank": 6,
            "component_id": 7, "count": 8, "start": 9, "words": 10}


def documents(spark, texts, extra=False, schema=SCHEMA):
    """A documents table of ``texts``; ids count from 0, some other columns are null."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"src{i % 3}",
             None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schema)
    if extra:
        from pyspark.sql import functions as F

        df = df.withColumns({name: F.lit(value) for name, value in CLASHING.items()})
    return df


def with_keys(df, keys):
    """``df`` with ``doc_id`` looked up in ``keys``, where keys may be repeated or null."""
    from pyspark.sql import functions as F

    return df.withColumn("doc_id", F.array(*[F.lit(k).cast("long") for k in keys])[F.col("doc_id").cast("int")])


def odd_texts(seed=1, n=60):
    """Null, empty and blank texts, one very long one, repeats, and pieces of other texts."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and", "Ünder", "größe", "x", "a.b", "naïve", "日本", "--", "End."] + [
        f"w{i}" for i in range(40)]
    say = lambda k: " ".join(rng.choices(vocabulary, k=k))
    texts = [None, "", "   \n\t ", "one", say(20_000)]
    shared = [say(30) for _ in range(3)]
    while len(texts) < n:
        kind = rng.randrange(4)
        text = say(rng.randrange(1, 80))
        if kind == 1:
            text = f"{text}\n{rng.choice(shared)} {say(5)}"
        elif kind == 2:
            text = rng.choice([t for t in texts if t]) if len(texts) > 8 else text
        elif kind == 3:
            words = rng.choice(shared).split()
            cut = rng.randrange(len(words))
            text = " ".join(words[cut:] + text.split()[:4] + words[:cut])
        texts.append(text)
    return texts

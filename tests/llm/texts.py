"""Small made-up documents with odd rows, shared by the tests of the corpus operators."""

import random

from pyspark.sql import types as T

SYLLABLES = {"en": ["the", "ing", "an", "ed", "tion", "wh"], "de": ["sch", "ung", "ei", "ü", "ß", "ver"]}
#: The last columns clash with names that operators use inside.
SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("n_chars", T.LongType()), T.StructField("row", T.StringType()), T.StructField("n", T.StringType()),
    T.StructField("print", T.StringType()), T.StructField("recipe", T.StringType())])


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def rows() -> list[tuple[int, str | None, str | None]]:
    """Id, text and language; texts are made up, personal data included."""
    rng = random.Random(4)
    out = [prose(rng, lang, rng.randint(5, 200)) for lang in ("en", "de") * 40]
    langs: list[str | None] = ["en", "de"] * 40
    near = out[0].split(" ")
    extra = [None, "", " \n\t ", "12 345 --", "x", out[0], out[0].replace(" ", "  "), out[2] + "\n", " ".join([*near[:-1], "zzz"]),
             "Mail a.b@c.example.org or 10.0.0.1, card 4111 1111 1111 1111, tel +1 (051) 555-0588.", "<|endoftext|>  a　b\x1c c <|endoftext|>",
             prose(rng, "en", 30_000), "日本語のテキスト", "a" * 30_000, out[4] * 2]
    out += extra
    langs += [None] * len(extra)
    return [(i * 3 + 1, t, lang) for i, (t, lang) in enumerate(zip(out, langs, strict=True))]


def table(spark, some=None):
    return spark.createDataFrame([(i, t, lang, len(t or ""), "a", "b", "c", "d") for i, t, lang in (rows() if some is None else some)], SCHEMA).repartition(3)

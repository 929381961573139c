"""Lyric cleaning and key building on hand-worked cases."""

from pyspark.sql import functions as F

from songlens.functions.text import canonical_key, clean_lyrics, lookup_key, ngram_tokens


def _one(spark, expr, **cols):
    df = spark.createDataFrame([tuple(cols.values())], ", ".join(f"{k} string" for k in cols))
    return df.select(expr.alias("out")).first()["out"]


def test_cleaning_example(spark):
    text = "[Chorus: X] Don't STOP the 2 lights! http://a.b/c [Solo]"
    assert _one(spark, clean_lyrics(F.col("t"), ["the"]), t=text) == "don't stop lights solo"
    assert _one(spark, ngram_tokens(clean_lyrics(F.col("t"), ["the"])), t=text) == ["don", "stop", "lights", "solo"]


def test_cleaning_edge_cases(spark):
    # Made-up lyrics with mixed line breaks, no-break spaces, separators and a tag split over lines.
    text = "[VERSE 2: Name]\r\nLine one\x1ctwo\twww.site.com/x\n[Pre-Chorus\n]end xhttpfoo bar"
    out = _one(spark, clean_lyrics(F.col("t"), []), t=text)
    assert out == "line one two pre chorus end x bar"


def test_section_tag_only_on_same_line(spark):
    assert _one(spark, clean_lyrics(F.col("t"), []), t="[Intro] a [bridge x\n] b") == "a bridge x b"


def test_canonical_keys(spark):
    key = canonical_key(F.col("n"), F.col("a"))
    assert _one(spark, key, n="Night Drive (Live) - 2011 Remaster", a="The Owls feat. Kay") == "night drive|the owls"
    assert _one(spark, key, n="Anti-Gravity", a="A/B") == "anti|a b"
    assert _one(spark, key, n="Live Café", a="Zoë") == "caf|zo"


def test_lookup_key_trims_unicode_space(spark):
    assert _one(spark, lookup_key(F.col("n"), F.col("a")), n=" Song ", a=" ARTIST\t") == "song — artist"

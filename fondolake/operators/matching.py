"""Matching fund requests to provider and registry funds.

Substring matches cannot be equi joins, and a cross product of requests and funds
would not scale. Containment therefore builds candidates with exact n-gram
probes: if a needle occurs inside a text, every n-gram of the needle occurs in
that text, so joining on the needle's rarest n-gram finds every text that could
contain it. Candidates are then verified with the real predicate. Matches by single
words are looked up by sets of words instead, as common words occur in most names.
Distinct query strings are matched once and joined back, and each distinct name stands
for its first fund, so a popular query or a repeated name costs the same as a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondolake.session import materialize

GRAM = 3
# Lengths of the n-grams that needles are probed with: each needle takes the longest one that it can hold.
PROBE_GRAMS = (1, 2, 3, 4, 8, 16, 32)
# A query with more distinct words than this is not looked up by all sets of its words.
MAX_SET_WORDS = 12


def _grams(s: Column, k: Column) -> Column:
    """All substrings of length ``k`` of ``s`` (empty when ``s`` is shorter)."""
    n = F.length(s) - k + 1
    return F.when(n >= 1, F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(s, i, k))) \
        .otherwise(F.array().cast("array<string>"))


def _grams_of(s: Column, lengths) -> Column:
    """Distinct substrings of the given lengths."""
    return F.array_distinct(F.flatten(F.array(*[_grams(s, F.lit(k)) for k in lengths])))


def containment_pairs(needles: DataFrame, texts: DataFrame) -> DataFrame:
    """Exact pairs ``(needle, text)`` where the non-empty needle occurs in the text.

    ``needles`` has a string column ``needle`` and ``texts`` a string column
    ``text``; both are de-duplicated first. Each needle is probed only with its
    n-gram that the fewest texts contain. The n-grams are about half as long as the
    needle or longer, so that few texts hold one without holding the needle.

    A small table of texts has hundreds of times as many n-grams, which Spark would still take for small
    and copy to every worker. The hints make it exchange them by n-gram.
    """
    nd = needles.select("needle").filter(F.col("needle").isNotNull() & (F.length("needle") > 0)).distinct()
    tx = texts.select("text").filter(F.col("text").isNotNull() & (F.length("text") > 0)).distinct()
    text_grams = tx.select("text", F.explode(_grams_of(F.col("text"), PROBE_GRAMS)).alias("gram"))
    freq = text_grams.groupBy("gram").agg(F.count("*").alias("df"))
    k = F.array_max(F.filter(F.array(*[F.lit(g) for g in PROBE_GRAMS]), lambda g: g <= F.length("needle")))
    needle_grams = nd.select("needle", F.explode(F.array_distinct(_grams(F.col("needle"), k))).alias("gram"))
    # One aggregate per needle: its rarest gram (``min_by`` skips grams no text holds),
    # and whether every one of its grams occurs in some text; if not, it cannot match.
    probes = (needle_grams.join(freq.hint("merge"), "gram", "left")
              .groupBy("needle").agg(F.min_by("gram", F.when(F.col("df").isNotNull(), F.struct("df", "gram")))
                                     .alias("gram"),
                                     F.count("df").alias("grams_found"), F.count("*").alias("grams_total"))
              .filter(F.col("grams_found") == F.col("grams_total")).select("needle", "gram"))
    probed = text_grams.join(probes, "gram", "left_semi")  # so few n-grams are exchanged
    cands = probes.join(probed.hint("merge"), "gram").select("needle", "text")
    return cands.filter(F.col("text").contains(F.col("needle")))


# ---------------------------------------------------------------- provider match

def provider_match(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """First catalog fund, in catalog order, whose name or symbol holds the query or
    whose name the query holds (all lower-cased, no trimming).

    A query of up to three characters would list much of the catalog, so it is looked up
    in a table that has the first fund for each string of that length.
    """
    q = F.lower(F.col("query"))
    reqs = requests.select("request_id", "query", q.alias("q"))
    valid_q = reqs.filter(F.col("q").isNotNull() & (F.trim(F.col("q")) != "") &
                          (F.regexp_replace("q", r"(?U)\s", "") != ""))
    cat = catalog.select(
        "provider_id", "response_id", "pos",
        *[F.when(F.regexp_replace(F.lower(c), r"(?U)\s", "") != "", F.lower(c)).alias(a)  # a blank one never matches
          for c, a in (("name", "n"), ("symbol", "s"))])
    qs = valid_q.select(F.col("q").alias("needle")).distinct()
    names = cat.select(F.col("n").alias("text"))
    symbols = cat.select(F.col("s").alias("text"))

    long_qs = qs.filter(F.length("needle") > GRAM)
    short = (cat.select(F.explode(F.array_distinct(F.concat(
                 *[F.coalesce(_grams_of(F.col(c), range(1, GRAM + 1)), F.array().cast("array<string>")) for c in ("n", "s")]))).alias("q"),
                 "provider_id", "response_id", "pos")
             .groupBy("q").agg(F.min(F.struct("response_id", "pos", "provider_id")).alias("f"))
             .join(qs.filter(F.length("needle") <= GRAM).withColumnRenamed("needle", "q"), "q", "left_semi")
             .select("q", "f"))

    q_in_name = containment_pairs(long_qs, names).select(F.col("needle").alias("q"), F.col("text").alias("n"))
    q_in_symbol = containment_pairs(long_qs, symbols).select(F.col("needle").alias("q"), F.col("text").alias("s"))
    name_in_q = containment_pairs(names.select(F.col("text").alias("needle")),
                                  qs.select(F.col("needle").alias("text"))) \
        .select(F.col("text").alias("q"), F.col("needle").alias("n"))

    fund = F.struct("response_id", "pos", "provider_id")
    by_name = cat.filter(F.col("n").isNotNull()).groupBy("n").agg(F.min(fund).alias("f"))
    by_symbol = cat.filter(F.col("s").isNotNull()).groupBy("s").agg(F.min(fund).alias("f"))
    hits = (q_in_name.unionByName(name_in_q).join(by_name, "n").select("q", "f").unionByName(short)
            .unionByName(q_in_symbol.join(by_symbol, "s").select("q", "f")))
    first = hits.groupBy("q").agg(F.min("f")["provider_id"].alias("provider_id"))
    return reqs.join(first, "q", "left").select("request_id", "query", "provider_id")


# ---------------------------------------------------------------- name match

def _words(s: Column) -> Column:
    return F.filter(F.split(s, r"(?U)\s+"), lambda w: w != "")


def _set_keys(words: Column) -> Column:
    """Every set of the given distinct words: its words in order, each after a space."""
    return F.aggregate(words, F.array(F.lit("")), lambda sets, w: F.concat(sets, F.transform(sets, lambda s: F.concat(s, F.lit(" "), w))))


def _words_and_pairs(words: Column) -> Column:
    """Each of the given sorted words, and each two of them with a space between."""
    return F.flatten(F.transform(words, lambda w, i: F.concat(F.array(w), F.transform(
        F.slice(words, i + 2, F.size(words)), lambda other: F.concat(w, F.lit(" "), other)))))


def _partial_matches(qs: DataFrame, names: DataFrame, min_score: float) -> DataFrame:
    """For each query ``q``, the share of its words found in a name, times 60, and the first of the best names.

    ``names`` has each name ``n`` once with its first fund ``first``. A name counts as the set of
    query words that it holds, so names with equal sets are one. The best name of a query is the first
    one that holds the largest set of its words. Sets are taken from the queries, as a name can hold many
    words that no query has together, and each is looked up once, among the names that hold its two rarest
    words. Queries of very many words are compared with each name that holds one of their rarest words.
    """
    asked = qs.select("q", F.array_sort(_words(F.col("q"))).alias("words"))
    bags = asked.select("words").distinct()
    n_words = names.select("n", "first", F.explode(F.array_distinct(_words(F.col("n")))).alias("nword"))
    vocab = containment_pairs(bags.select(F.explode("words").alias("needle")), n_words.select(F.col("nword").alias("text")))
    held = (n_words.join(vocab.withColumnRenamed("text", "nword"), "nword")
            .groupBy("n").agg(F.min("first").alias("first"), F.array_sort(F.collect_set("needle")).alias("held")))
    sets = materialize(held.groupBy("held").agg(F.min("first").alias("first")))

    def score(found):
        return F.lit(60.0) * found / F.size("words")

    listed = sets.select("held", "first", F.explode("held").alias("word"))
    rarity = listed.groupBy("word").agg(F.count("*").alias("names"))
    known = materialize(bags.select("words", F.explode(F.array_distinct("words")).alias("word")).join(rarity, "word")
                        .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("names", "word")))["word"].alias("known")))
    few = F.size("known") <= MAX_SET_WORDS

    wanted = (known.filter(few).select("words", F.explode(_set_keys(F.col("known"))).alias("key"))
              .withColumn("found", F.size(F.filter("words", lambda w: F.array_contains(F.split("key", " "), w))))
              .filter((F.col("found") > 0) & (score(F.col("found")) > min_score)))
    keys = wanted.select("key").distinct().withColumn("set", F.split(F.ltrim("key"), " "))
    by_set = (keys.withColumn("probe", F.array_join(F.array_sort(F.slice("set", 1, 2)), " "))
              .join(sets.select("held", "first", F.explode(_words_and_pairs(F.col("held"))).alias("probe")).hint("merge"), "probe")
              .filter(F.forall("set", lambda w: F.array_contains("held", w)))
              .groupBy("key").agg(F.min("first").alias("first")))
    looked_up = wanted.join(by_set, "key").select("words", "found", "first")

    # A name that scores enough misses fewer words than this, so it holds at least one of that many rarest words.
    missing = F.ceil(F.size("words") * max(1 - min_score / 60, 0.0)).cast("int")
    compared = (known.filter(~few).select("words", F.explode(F.slice("known", 1, missing)).alias("word")).join(listed.hint("merge"), "word")
                .select("words", F.size(F.filter("words", lambda w: F.array_contains("held", w))).alias("found"), "first")
                .filter(score(F.col("found")) > min_score))

    best = (looked_up.unionByName(compared).groupBy("words")
            .agg(F.max("found").alias("found"), F.min_by("first", F.struct(-F.col("found"), "first")).alias("first")))
    return asked.join(best, "words").select("q", score(F.col("found")).alias("score"), "first")


def fund_name_match(requests: DataFrame, registry: DataFrame, min_score: float = 30.0) -> DataFrame:
    """Best registry fund per request by name score; the score must exceed ``min_score``.

    A name equal to the query scores 100, one that contains it 80, any other 60 x the share of query
    words found inside a name word. So only queries that no name contains are matched by their words.
    """
    q = F.regexp_replace(F.lower(F.col("query")), "_", " ")
    reqs = requests.select("request_id", q.alias("q"))
    qs = reqs.filter(F.size(_words(F.col("q"))) > 0).select("q").distinct()
    names = registry.filter(F.col("name").isNotNull()).groupBy(F.lower("name").alias("n")).agg(
        F.min(F.struct("page_id", "item_no", "run")).alias("first"))
    equal = F.col("needle") == F.col("text")
    whole = (containment_pairs(qs.select(F.col("q").alias("needle")), names.select(F.col("n").alias("text")))
             .join(names.withColumnRenamed("n", "text"), "text")
             .groupBy(F.col("needle").alias("q"))
             .agg(F.max(F.when(equal, 100.0).otherwise(80.0)).alias("score"),
                  F.coalesce(F.min(F.when(equal, F.col("first"))), F.min("first")).alias("first")))
    scored = materialize(qs.join(whole, "q", "left"))
    partial = _partial_matches(scored.filter("score IS NULL"), names, min_score)
    best = scored.filter("score IS NOT NULL").unionByName(partial).filter(F.col("score") > min_score)
    return reqs.join(best, "q", "left").select(
        "request_id", F.col("first.run").alias("run"), F.when(F.col("first").isNotNull(), F.col("score")).alias("score"))


# ---------------------------------------------------------------- ids and resolution

def clean_fund_ids(catalog: DataFrame) -> DataFrame:
    run = F.trim(F.col("run"))
    return catalog.filter(F.col("run").isNotNull() & (run != "")).select(
        "provider_id", "run",
        F.trim(F.substring_index(run, "-", 1)).alias("rut"),
        run.rlike(r"^\d+-[\dkK]$").alias("well_formed"))


def fund_resolve(requests: DataFrame, provider_hits: DataFrame, catalog: DataFrame,
                 registry: DataFrame, name_hits: DataFrame) -> DataFrame:
    """Registry fund per request: by the provider's fund id first, else by name."""
    prov = provider_hits.join(catalog.select("provider_id", F.col("run").alias("p_run")), "provider_id", "left") \
        .select("request_id", F.trim(F.substring_index(F.trim("p_run"), "-", 1)).alias("prut"))
    by_rut = registry.groupBy("rut").agg(
        F.min_by("run", F.struct("page_id", "item_no")).alias("id_run"))
    j = (requests.select("request_id")
         .join(prov, "request_id", "left")
         .join(by_rut, F.col("prut") == F.col("rut"), "left")
         .join(name_hits.select("request_id", F.col("run").alias("name_run")), "request_id", "left"))
    prut_ok = F.col("prut").isNotNull() & (F.col("prut") != "")
    use_id = prut_ok & F.col("id_run").isNotNull()
    run = F.when(use_id, F.col("id_run")).otherwise(F.col("name_run"))
    method = F.when(use_id, "id").when(F.col("name_run").isNotNull(), "name")
    mismatch = (method == "name") & prut_ok & (F.substring_index(run, "-", 1) != F.col("prut"))
    return j.select("request_id", run.alias("run"), method.alias("method"),
                    F.coalesce(mismatch, F.lit(False)).alias("id_mismatch"))


def fund_series_join(catalog: DataFrame, series: DataFrame) -> DataFrame:
    """Each catalog fund with its ordered series names and the first series' price."""
    per_fund = series.groupBy("provider_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "series"))).alias("s"),
        F.min_by(F.struct("last_date", "last_price"), F.col("pos")).alias("first"))
    j = catalog.select("provider_id").join(per_fund, "provider_id", "left")
    names = F.coalesce(F.transform("s", lambda x: x["series"]), F.array().cast("array<string>"))
    return j.select(
        "provider_id", F.size(names).cast("int").alias("series_count"), names.alias("series"),
        F.col("first.last_date").alias("price_date"), F.col("first.last_price").alias("price"))


def fund_worklist(registry: DataFrame) -> DataFrame:
    return registry.groupBy(F.lower("name").alias("name_lower")).agg(F.count("*").alias("funds"))


def active_fund_filter(registry: DataFrame, status: DataFrame) -> DataFrame:
    """Registry funds that are neither liquidated nor merged; unknown status stays."""
    j = registry.join(status.select("rut", "status"), "rut", "left")
    keep = (~F.coalesce(F.col("status").isin("Liquidado", "Fusionado"), F.lit(False))
            & F.col("run").isNotNull() & (F.trim("run") != ""))
    return j.filter(keep).select("run", "rut", "status")

"""Jobs over crawled catalog pages and API responses, through to deduplicated listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph
from ..operators.dedupe import keep_deepest
from ..plans import layers
from ..sources import api, pages
from ..tables import load


def page_states(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_state(load(spark, root, "catalog_pages"))


def extract_page_state(spark: SparkSession, root: str) -> DataFrame:
    return page_states(spark, root).select("page_id", "import_id", "url", "has_state", "error", "hit_count")


def extract_category_links(spark: SparkSession, root: str) -> DataFrame:
    return pages.category_links(page_states(spark, root))


def reachable_from_states(states: DataFrame) -> DataFrame:
    """Per run, pages reachable from the root through links: ``import_id, url, hops, depth, loaded``."""
    states = states.select("page_id", "import_id", "url", "fetch_seq", "has_state", "state")
    root_url = pages.BASE_URL + pages.ROOT_PATH
    roots = (states.filter(F.col("url") == root_url)
             .groupBy("import_id")
             .agg(F.min_by(F.struct("page_id", "has_state"), F.col("fetch_seq")).alias("_r"))
             .filter("_r.has_state")
             .select("import_id", F.col("_r.page_id").alias("root_page")))
    links = pages.category_links(states)
    readable = states.filter(F.col("has_state")).select("import_id", F.col("url").alias("node")).distinct()
    seeds = (links.join(roots, (links.import_id == roots.import_id) & (links.page_id == roots.root_page))
             .select(links.import_id, F.col("dst_url").alias("node"), F.lit(1).alias("hops"))
             .filter(F.col("node") != root_url).distinct())
    # The root is never walked into: a copy of it that landed later must not add its links.
    edges = (links.select("import_id", F.col("src_url").alias("src"), F.col("dst_url").alias("dst"))
             .filter(F.col("dst") != root_url))
    reached = graph.reachable(edges, seeds, readable)
    loaded = readable.withColumn("loaded", F.lit(True))
    return (reached.join(loaded, ["import_id", "node"], "left")
            .select("import_id", F.col("node").alias("url"), F.col("hops").cast("int"),
                    pages.url_depth(F.col("node")).alias("depth"),
                    F.coalesce(F.col("loaded"), F.lit(False)).alias("loaded")))


def reachable_pages(spark: SparkSession, root: str) -> DataFrame:
    return reachable_from_states(page_states(spark, root))


def flatten_search_hits(spark: SparkSession, root: str) -> DataFrame:
    return pages.search_hits(page_states(spark, root))


def unwrapped(spark: SparkSession, root: str) -> DataFrame:
    return api.unwrap(load(spark, root, "api_responses"))


def unwrap_api_responses(spark: SparkSession, root: str) -> DataFrame:
    return unwrapped(spark, root).select("response_id", "import_id", "kind", "usable", "error")


def extract_root_categories(spark: SparkSession, root: str) -> DataFrame:
    return api.root_categories(unwrapped(spark, root))


def category_tree(u: DataFrame) -> DataFrame:
    return api.category_tree(u, api.root_categories(u))


def flatten_category_tree(spark: SparkSession, root: str) -> DataFrame:
    return category_tree(unwrapped(spark, root)).drop("root_pos")


def api_products(u: DataFrame) -> DataFrame:
    return api.api_products(u, category_tree(u))


def flatten_api_products(spark: SparkSession, root: str) -> DataFrame:
    return api_products(unwrapped(spark, root)).drop("root_pos", "friendly_url")


def page_candidates(states: DataFrame, reached: DataFrame) -> DataFrame:
    """Search hits of pages the crawl reached and loaded, as dedup candidates."""
    hits = pages.search_hits(states)
    page_urls = states.select("page_id", "url")
    loaded = reached.filter("loaded").select("import_id", "url")
    return (hits.join(page_urls, "page_id").join(loaded, ["import_id", "url"], "left_semi")
            .withColumn("origin", F.lit("page"))
            .withColumn("origin_id", F.col("page_id"))
            .withColumn("item_pos", F.col("hit_pos"))
            .withColumn("seq", F.struct(F.col("fetch_seq").alias("a"), F.col("hit_pos").alias("b"),
                                        F.lit(None).cast("string").alias("c"), F.lit(None).cast("int").alias("d"),
                                        F.lit(None).cast("int").alias("e"))))


def response_candidates(products: DataFrame) -> DataFrame:
    return (products.withColumn("origin", F.lit("response"))
            .withColumn("origin_id", F.col("response_id"))
            .withColumn("item_pos", F.col("product_pos"))
            .withColumn("seq", F.struct(F.col("root_pos").alias("a"), F.col("depth").alias("b"),
                                        F.col("friendly_url").alias("c"), F.col("page_offset").alias("d"),
                                        F.col("product_pos").alias("e"))))


def keep_deepest_listing(spark: SparkSession, root: str) -> DataFrame:
    states = layers.staged(page_states(spark, root).drop("html"), "page-states")
    cands = page_candidates(states, reachable_from_states(states))
    resp = response_candidates(api_products(layers.staged(unwrapped(spark, root).drop("body"), "responses")))
    cols = ["origin", "origin_id", "item_pos", "import_id", "store", "source_id", "depth", "seq"]
    kept = keep_deepest(cands.select(*cols).unionByName(resp.select(*cols)))
    return kept.select("origin", "origin_id", "item_pos", "import_id", "store", "source_id", "depth")


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    states = layers.staged(page_states(spark, root).drop("html"), "page-states")
    reached = reachable_from_states(states)
    root_url = pages.BASE_URL + pages.ROOT_PATH
    landed = states.groupBy("import_id").agg(F.count("*").alias("pages_landed"),
                                             F.count_if(F.col("has_state")).alias("pages_readable"))
    reach = reached.groupBy("import_id").agg(F.count("*").alias("pages_reached"),
                                             F.count_if(~F.col("loaded")).alias("reached_missing"))
    orphans = (states.filter(F.col("url") != root_url).select("import_id", "url")
               .join(reached.select("import_id", "url"), ["import_id", "url"], "left_anti")
               .groupBy("import_id").agg(F.count("*").alias("orphan_pages")))
    cands = page_candidates(states, reached)
    hits = cands.groupBy("import_id").agg(F.count("*").alias("hits"))
    listings = (keep_deepest(cands.select("origin", "origin_id", "item_pos", "import_id", "store", "source_id",
                                          "depth", "seq"))
                .groupBy("import_id").agg(F.count("*").alias("listings")))
    out = landed
    for part in (reach, orphans, hits, listings):
        out = out.join(part, "import_id", "left")
    return out.fillna(0, ["pages_reached", "reached_missing", "orphan_pages", "hits", "listings"]).select(
        "import_id", "pages_landed", "pages_readable", "pages_reached", "reached_missing", "orphan_pages",
        "hits", "listings")

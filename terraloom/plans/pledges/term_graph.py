"""Build and analyse the term co-occurrence graph.

Link strength is the number of documents containing both terms divided by the larger of their document
frequencies. Every job here can reuse the output of `country_term_counts`, passed as `terms_dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from terraloom.jobs import job
from terraloom.operators.graph import (
    symmetrize_edges,
    complete_graph_mst,
    connected_components,
    spanning_forest,
)
from terraloom.operators.joins import skew_safe_join
from terraloom.operators.pairs import pairs_within_groups, cross_join_within_groups
from terraloom.operators.ranking import top_rows
from terraloom.operators.similarity import (
    SetIndex,
    index_sets,
    most_similar_pairs,
    similar_pairs,
)
from terraloom.plans.pledges.terms import country_terms, read_document_terms
from terraloom.scratch import stage
from terraloom.sources.outputs import Outputs

PAIR_KEY = ["term_a", "term_b"]
STRONG_LINK_THRESHOLD = 0.5
# Number of pivot terms (first in sort order) used to prune minimum spanning tree candidates. Affects performance only.
N_PIVOTS = 32


def vocabulary(terms: DataFrame) -> DataFrame:
    """Return (term, n, twins, id), where `n` is document frequency and `twins` a 128-bit hash of the document set.

    Terms with the same `twins` hash occur in the same documents, such as all terms unique to one long document.
    They link to each other with strength 1 and have identical links to other terms, so a few can represent the group.
    """
    hash_parts = (
        bit_xor(xxhash64(lit(part), "document_id")).alias(part)
        for part in ("high", "low")
    )
    term_stats = terms.groupBy("term").agg(
        count("*").alias("n"), struct(*hash_parts).alias("twins")
    )
    return stage(term_stats.withColumn("id", monotonically_increasing_id()))


def postings(terms: DataFrame, vocab: DataFrame) -> DataFrame:
    """Return (document_id, id, n) postings for the terms in a staged `vocabulary` or a subset of one."""
    terms_with_ids = skew_safe_join(
        terms.select("document_id", "term"), vocab.select("term", "id", "n"), ["term"]
    )
    return stage(terms_with_ids.drop("term"))


def _index_document_sets(term_postings: DataFrame) -> SetIndex:
    return index_sets(term_postings.withColumnRenamed("document_id", "token"))


def _resolve_term_names(pairs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Convert (id_a, id_b, n_both, similarity) pairs to term links by looking up the ids in `vocab`."""
    for suffix in "ab":
        term_lookup = vocab.select(
            col("id").alias(f"id_{suffix}"), struct("term", "n").alias(suffix)
        )
        pairs = skew_safe_join(pairs, term_lookup, [f"id_{suffix}"])
    first = least("a", "b")
    second = greatest("a", "b")
    endpoint_columns = {
        "term_a": first.term,
        "term_b": second.term,
        "n_a": first.n,
        "n_b": second.n,
    }
    return pairs.withColumns(endpoint_columns).select(
        *PAIR_KEY, "n_both", "n_a", "n_b", col("similarity").alias("strength")
    )


def build_links(
    term_postings: DataFrame, vocab: DataFrame, cutoff: float = 0.0
) -> DataFrame:
    """Return (term_a, term_b, n_both, n_a, n_b, strength) for all pairs with strength above `cutoff`.

    A positive cutoff uses a similarity join on the terms' document sets, which avoids generating most weaker pairs.
    Pairs are counted by term id, and names are resolved only for the pairs that remain.
    """
    if cutoff > 0:
        return _resolve_term_names(
            similar_pairs(_index_document_sets(term_postings), cutoff), vocab
        )
    a, b = col("a"), col("b")
    pair_counts = (
        pairs_within_groups(term_postings, ["document_id"], "id")
        .groupBy(a.id.alias("id_a"), b.id.alias("id_b"))
        .agg(
            count("*").alias("n_both"),
            (count("*") / F.max(greatest(a.n, b.n))).alias("similarity"),
        )
    )
    return _resolve_term_names(pair_counts, vocab)


def build_all_links(terms: DataFrame) -> DataFrame:
    vocab = vocabulary(terms)
    return build_links(postings(terms, vocab), vocab)


def build_links_for_terms(
    selected_terms: DataFrame, term_postings: DataFrame, vocab: DataFrame
) -> DataFrame:
    """Build the links with at least one endpoint in `selected_terms`, using the same schema as `build_links`."""
    left, right = (
        df.withColumnsRenamed({"id": f"id_{suffix}", "n": f"n_{suffix}"})
        for df, suffix in (
            (term_postings, "a"),
            (term_postings.join(selected_terms, "id", "left_semi"), "b"),
        )
    )
    cooccurrences = cross_join_within_groups(left, right, ["document_id"]).filter(
        col("id_a") != col("id_b")
    )
    similarity = (count("*") / F.max(greatest("n_a", "n_b"))).alias("similarity")
    return _resolve_term_names(
        cooccurrences.groupBy("id_a", "id_b").agg(
            count("*").alias("n_both"), similarity
        ),
        vocab,
    ).distinct()


def build_mst_candidate_links(
    term_postings: DataFrame, vocab: DataFrame, n_pivots: int = N_PIVOTS
) -> DataFrame:
    """Build the links needed for the minimum spanning tree, where terms that never co-occur have strength 0.

    The tree starts with the zero-strength links of the pivots (the first terms in sort order), which connect nearly
    all terms into one component. No later pair within that component can enter the tree, regardless of strength,
    so those pairs are never generated.
    """
    pivots = [
        term
        for (term,) in vocab.select("term").orderBy("term").limit(n_pivots).collect()
    ]
    is_pivot = col("term").isin(pivots)
    pivot_edges = symmetrize_edges(
        build_links_for_terms(vocab.filter(is_pivot), term_postings, vocab)
        .select(*PAIR_KEY)
        .toDF("u", "v")
    )
    pivot_pairs = vocab.select("term", explode(lit(pivots).cast("array<string>"))).toDF(
        *pivot_edges.columns
    )
    components = connected_components(
        pivot_pairs.join(pivot_edges, pivot_edges.columns, "left_anti").toDF("u", "v")
    )
    largest_component = (
        components.groupBy("component")
        .count()
        .orderBy(desc("count"), "component")
        .limit(1)
    )
    labelled_terms = vocab.join(
        components.join(largest_component, "component").withColumnRenamed(
            "node", "term"
        ),
        "term",
        "left",
    )
    return build_links_for_terms(
        stage(labelled_terms.filter(is_pivot | isnull("component")).select("id")),
        term_postings,
        vocab,
    )


def _with_strong_links(
    tree_links: DataFrame, strong_links: DataFrame, flag_col: str
) -> DataFrame:
    """Union and deduplicate both sets of links, setting `flag_col` to true for those in `tree_links`."""
    flagged_links = (
        df.select(*PAIR_KEY, "strength", lit(df is tree_links).alias(flag_col))
        for df in (tree_links, strong_links)
    )
    return (
        DataFrame.union(*flagged_links)
        .groupBy(*PAIR_KEY, "strength")
        .agg(bool_or(flag_col).alias(flag_col))
    )


@job
def term_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    terms_dir: str | None = None,
) -> DataFrame:
    """Save the full graph as node and edge tables, and return the links between terms."""
    outputs = Outputs(spark, out_dir)
    terms = stage(read_document_terms(spark, data_dir, terms_dir))
    mentions = outputs.save("mention_edges", country_terms(terms))
    for node_type in ("country", "term"):
        outputs.table(f"{node_type}_nodes").replace(
            mentions.select(node_type).distinct()
        )
    links = build_all_links(terms).selectExpr(
        *PAIR_KEY,
        "n_both",
        "n_a",
        "n_b",
        "n_both / n_b AS p_a_given_b",
        "n_both / n_a AS p_b_given_a",
        "strength",
    )
    return outputs.save("term_links", links)


@job
def strongest_term_links(
    spark: SparkSession, data_dir: str, *, limit: int = 20, terms_dir: str | None = None
) -> DataFrame:
    """Rank the strongest term links, excluding pairs with identical document sets."""
    terms = read_document_terms(spark, data_dir, terms_dir)
    # Keep only the first `limit` terms per document set: a later term's link ranks below `limit` equivalent links.
    vocab = stage(top_rows(vocabulary(terms), ["term"], limit, "place", per=["twins"]))
    candidates = _resolve_term_names(
        most_similar_pairs(_index_document_sets(postings(terms, vocab)), limit), vocab
    )
    ranked = top_rows(candidates, [desc("strength"), *PAIR_KEY], limit, "link_rank")
    return ranked.select("link_rank", *PAIR_KEY, "n_both", "strength")


@job
def term_neighbourhoods(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: float = STRONG_LINK_THRESHOLD,
    terms_dir: str | None = None,
) -> DataFrame:
    """Cluster terms into connected components of strong links, each named after its first term in sort order."""
    if not 0 <= cutoff < 1:
        raise ValueError("The cutoff must be at least 0 and below 1.")
    terms = read_document_terms(spark, data_dir, terms_dir)
    vocab = vocabulary(terms)
    # Collapse terms with identical document sets into one node, named after the first term and weighted by `size`.
    min_exprs = (F.min(name).alias(name) for name in ("term", "id"))
    nodes = stage(vocab.groupBy("twins", "n").agg(*min_exprs, count("*").alias("size")))
    edges = stage(
        build_links(postings(terms, nodes), nodes, cutoff)
        .select(*PAIR_KEY)
        .toDF("u", "v")
    )
    degrees = (
        symmetrize_edges(edges)
        .join(nodes.withColumnRenamed("term", "neighbour"), "neighbour")
        .groupBy("node")
        .agg(F.sum("size").alias("outside_links"))
    )
    labelled_nodes = stage(
        nodes.withColumnRenamed("term", "node")
        .join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .withColumn("n_links", zeroifnull("outside_links") + col("size") - 1)
    )
    neighbourhoods = labelled_nodes.groupBy("component").agg(
        F.min("node").alias("neighbourhood"), F.sum("size").alias("n_terms")
    )
    members = skew_safe_join(vocab, labelled_nodes.drop("n", "id"), ["twins"])
    return skew_safe_join(members, stage(neighbourhoods), ["component"]).select(
        "term", "neighbourhood", "n_terms", "n_links"
    )


@job
def term_strong_backbone(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: float = STRONG_LINK_THRESHOLD,
    terms_dir: str | None = None,
) -> DataFrame:
    """Prune the graph to its maximum spanning forest plus all strong links, for readability."""
    terms = read_document_terms(spark, data_dir, terms_dir)
    vocab = vocabulary(terms)
    term_postings = postings(terms, vocab)
    # Each partition reduces its links to a forest as they are computed, so the full graph is never materialised.
    edges = build_links(term_postings, vocab).selectExpr(
        *PAIR_KEY, "strength", "term_a AS u", "term_b AS v", "-strength AS weakness"
    )
    return _with_strong_links(
        spanning_forest(edges, ["weakness", *PAIR_KEY]),
        build_links(term_postings, vocab, cutoff),
        "in_forest",
    )


@job
def term_spanning_tree(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: float = STRONG_LINK_THRESHOLD,
    terms_dir: str | None = None,
) -> DataFrame:
    """Save the strong links plus a minimum spanning tree that connects all terms for visualisation.

    Terms that never co-occur are treated as linked with strength 0, so the tree prefers those pairs. For a
    backbone that connects related terms, see `term_strong_backbone`.
    """
    terms = read_document_terms(spark, data_dir, terms_dir)
    vocab = vocabulary(terms)
    term_postings = postings(terms, vocab)
    edges = (
        build_mst_candidate_links(term_postings, vocab)
        .select(*PAIR_KEY, "strength")
        .toDF("u", "v", "weight")
    )
    tree = complete_graph_mst(vocab.select(col("term").alias("node")), edges).toDF(
        *PAIR_KEY, "strength"
    )
    pruned = _with_strong_links(
        tree, build_links(term_postings, vocab, cutoff), "in_tree"
    )
    return Outputs(spark, out_dir).save("pruned_term_graph", pruned)


@job
def top_shared_countries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limit: int = 20,
    terms_dir: str | None = None,
) -> DataFrame:
    """Save the shared term count for each country pair, and return the top pairs with their shared terms.

    The `shared_terms` table holds the same terms, one per row.
    """
    country_pair_key = ["country_a", "country_b"]
    term_countries = stage(
        read_document_terms(spark, data_dir, terms_dir)
        .select("term", "country")
        .distinct()
    )
    counts = (
        pairs_within_groups(term_countries, ["term"], "country")
        .groupBy(
            col("a.country").alias("country_a"), col("b.country").alias("country_b")
        )
        .agg(count("*").alias("n_shared"))
    )
    outputs = Outputs(spark, out_dir)
    top_pairs = top_rows(
        outputs.save("shared_term_counts", counts),
        [desc("n_shared"), *country_pair_key],
        limit,
        "pair_rank",
    )
    shared_terms = top_pairs.join(
        term_countries.toDF("term", "country_a"), "country_a"
    ).join(term_countries.toDF("term", "country_b"), ["country_b", "term"], "left_semi")
    terms_by_pair = outputs.save("shared_terms", shared_terms).groupBy(
        "pair_rank", *country_pair_key, "n_shared"
    )
    return terms_by_pair.agg(sort_array(collect_list("term")).alias("shared_terms"))

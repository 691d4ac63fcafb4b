"""Discover bot families that no existing rule matches, and propose patterns for them."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    col,
    count,
    count_if,
    crc32,
    desc,
    explode,
    floor,
    log2,
    max_by,
    posexplode,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from trafficlens.functions.columns import create_local_df
from trafficlens.functions.rules import MAX_COMPILED_RULES, Rule, RuleSet
from trafficlens.functions.words import tokenize_user_agent
from trafficlens.operators.components import connected_components
from trafficlens.operators.ranking import first_per_group
from trafficlens.operators.rule_audits import rule_precision
from trafficlens.operators.skew import lookup_join
from trafficlens.operators.traffic import (
    classify,
    visitor_months,
    with_first_matching_rule,
)
from trafficlens.workspace import materialize

# A word is minor if it accounts for at most this fraction of a user agent's total word weight.
MINOR_WORD_SHARE = 1 / 3

# Shorter words are wrapped in regex word boundaries to avoid matching inside other words.
MIN_SUBSTRING_LENGTH = 5

# Verdicts for one in this many user agents are held out from pattern selection.
HOLDOUT_MODULUS = 4


def cluster_agents(traffic: DataFrame) -> DataFrame:
    """Cluster the user agents in ``traffic`` by similarity.

    Each agent is normalized to a *shape*, the words that identify its software, by stripping versions,
    ids and contact addresses. Two shapes are neighbours if they are equal after removing at most one
    minor word from each, and clusters are the connected components of the neighbour graph. Neighbours
    are matched on a hash of their remaining words, which avoids pairwise comparisons.

    Each output row includes the cluster's size and ``keyword``, the suggested word for a new rule.
    """
    agents = materialize(
        traffic.groupBy(col("ua").alias("user_agent"))
        .agg(count("*").alias("hits"), visitor_months())
        .withColumn("shape", array_join(tokenize_user_agent("user_agent"), " "))
    )
    shapes = materialize(
        agents.groupBy("shape").agg(
            count("*").alias("agents"), F.sum("hits").alias("hits")
        )
    )
    words = materialize(_compute_word_weights(shapes))
    components = connected_components(_build_neighbour_edges(shapes, words)).toDF(
        "shape", "component"
    )
    members = materialize(shapes.join(components, "shape"))
    clusters = (
        members.groupBy("component")
        .agg(
            F.min(xxhash64("shape")).alias("cluster_id"),
            F.sum("agents").alias("cluster_agents"),
            F.sum("hits").alias("cluster_hits"),
        )
        .join(
            _select_keywords(words.join(members.select("shape", "component"), "shape")),
            "component",
            "left",
        )
    )
    shape_clusters = lookup_join(
        members.select("shape", "component"), clusters, "component"
    )
    return lookup_join(agents, shape_clusters, "shape").select(
        "cluster_id",
        "keyword",
        "cluster_agents",
        "cluster_hits",
        "user_agent",
        "hits",
        "visitor_months",
    )


def _compute_word_weights(shapes: DataFrame) -> DataFrame:
    """Weight each shape's words by the geometric mean of their IDF over hits and their IDF over shapes.

    The former downweights browser boilerplate; the latter downweights suffixes shared by unrelated software.
    """
    words = shapes.filter(col("shape") != "").select(
        "shape", "hits", posexplode(split("shape", " ")).alias("place", "word")
    )
    shape_idf = log2(shapes.agg(count("*")).scalar() / col("word_shapes"))
    hit_idf = log2(shapes.agg(F.sum("hits")).scalar() / col("word_hits"))
    weights = (
        words.groupBy("word")
        .agg(count("*").alias("word_shapes"), F.sum("hits").alias("word_hits"))
        .select("word", floor(100 * sqrt(shape_idf * hit_idf)).alias("weight"))
    )
    return lookup_join(words, weights, "word")


def _build_neighbour_edges(shapes: DataFrame, words: DataFrame) -> DataFrame:
    """Build edges from each shape to the hash of all its words, and to each hash that omits one minor word.

    Hashes are cast to numeric strings, so they cannot collide with a shape.
    """
    shape_window = Window.partitionBy("shape")
    word_hash = xxhash64("word")
    shape_hash = bit_xor(word_hash).over(shape_window)
    is_minor = col("weight") <= F.sum("weight").over(shape_window) * MINOR_WORD_SHARE
    hashes = array(
        when(col("place") == 0, shape_hash),
        when(is_minor, shape_hash.bitwiseXOR(word_hash)),
    )
    edges = words.withColumn("hashes", hashes.cast("array<string>")).select(
        col("shape").alias("a"), explode("hashes").alias("b")
    )
    empty_shape_self_loop = shapes.filter(col("shape") == "").select("shape", "shape")
    return edges.dropna().union(empty_shape_self_loop)


def _select_keywords(words: DataFrame) -> DataFrame:
    """Select each component's word with the highest hit-weighted score, breaking ties by earliest position."""
    scores = words.groupBy("component", col("word").alias("keyword")).agg(
        F.sum(col("weight") * col("hits")).alias("score"), F.min("place").alias("place")
    )
    top_keywords = first_per_group(
        scores, ["component"], [desc("score"), "place", "keyword"]
    )
    return top_keywords.select("component", "keyword")


def propose_patterns(
    traffic: DataFrame,
    verdicts: DataFrame,
    rules: RuleSet,
    limit: int = 25,
    min_precision: float = 0.8,
    min_agents: int = 2,
) -> DataFrame:
    """Propose up to ``limit`` new user-agent rules for confirmed bots that ``rules`` do not match.

    Each unmatched bot votes for the word in its user agent that is most common among unmatched bots
    and rare among humans. Words with enough votes are evaluated as rules, in descending order of
    unlabelled hits, until ``limit`` of them meet ``min_precision`` and match additional traffic.
    Held-out agents are excluded from selection, so their verdicts measure precision on unseen agents.
    The rows can be appended to the rule table; their ids give them lower priority than existing rules.
    """
    is_unlabelled = col("bot_family").isNull()
    agents = materialize(
        classify(traffic, rules)
        .filter(is_unlabelled)
        .groupBy("ua")
        .agg(count("*").alias("hits"))
    )
    verdicts = materialize(verdicts)
    is_held_out = crc32(col("ua").cast("binary")) % HOLDOUT_MODULUS == 0
    training = verdicts.filter(~is_held_out)
    holdout = verdicts.filter(is_held_out)
    unmatched = classify(training, rules.on_field("user_agent")).filter(is_unlabelled)
    word_hits = (
        agents.select(explode(tokenize_user_agent("ua")).alias("word"), "hits")
        .groupBy("word")
        .sum("hits")
    )
    candidate_hits = word_hits.join(
        _select_words_by_vote(unmatched, min_precision, min_agents), "word", "left_semi"
    )
    candidates = (
        row.word
        for row in candidate_hits.orderBy(desc("sum(hits)"), "word").toLocalIterator()
    )

    accepted = []
    while len(accepted) < limit and (
        words := list(islice(candidates, MAX_COMPILED_RULES))
    ):
        precise_rules = rule_precision(training, _words_to_rules(words)).filter(
            col("rule_precision") >= min_precision
        )
        words = accepted + _filter_matched_words(precise_rules, words)
        accepted = _filter_matched_words(
            with_first_matching_rule(agents, _words_to_rules(words)), words
        )[:limit]

    proposals = _words_to_rules(
        accepted, max((rule.rule_id for rule in rules), default=0) + 1
    )
    added_traffic = (
        with_first_matching_rule(agents, proposals)
        .groupBy("rule_id")
        .agg(
            count("*").alias("new_agents"),
            F.sum("hits").alias("new_hits"),
            max_by("ua", struct("hits", "ua")).alias("example"),
        )
    )
    holdout_metrics = rule_precision(holdout, proposals).selectExpr(
        "rule_id",
        "true_positives + false_positives AS held_out_agents",
        "rule_precision AS held_out_precision",
    )
    rows = [(rule.rule_id, rule.field, rule.pattern, rule.family) for rule in proposals]
    schema = "rule_id bigint, rule_field string, rule_pattern string, bot_family string"
    return (
        create_local_df(traffic.sparkSession, rows, schema)
        .join(rule_precision(training, proposals).drop("rule_recall"), "rule_id")
        .join(holdout_metrics, "rule_id")
        .join(added_traffic, "rule_id")
        .orderBy("rule_id")
    )


def _words_to_rules(words: list[str], first_id: int = 0) -> RuleSet:
    return RuleSet(
        Rule(
            rule_id,
            word,
            "user_agent",
            word if len(word) >= MIN_SUBSTRING_LENGTH else rf"\b{word}\b",
        )
        for rule_id, word in enumerate(words, start=first_id)
    )


def _filter_matched_words(matches: DataFrame, words: list[str]) -> list[str]:
    """Return the ``words`` whose index appears as a ``rule_id`` in ``matches``, preserving order."""
    return [
        words[rule_id]
        for (rule_id,) in sorted(
            matches.select("rule_id").dropna().distinct().collect()
        )
    ]


def _select_words_by_vote(
    unmatched: DataFrame, min_precision: float, min_agents: int
) -> DataFrame:
    words = materialize(
        unmatched.select(
            "ua", "is_bot", posexplode(tokenize_user_agent("ua")).alias("place", "word")
        )
    )
    precise_words = (
        words.groupBy("word")
        .agg(count_if("is_bot").alias("bots"), count("*").alias("agents"))
        .filter(col("bots") >= col("agents") * min_precision)
    )
    candidates = lookup_join(words.filter("is_bot"), precise_words, "word")
    votes = first_per_group(candidates, ["ua"], [desc("bots"), "place"])
    return votes.groupBy("word").count().filter(col("count") >= min_agents)

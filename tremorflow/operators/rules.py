"""Filter rules: which posts a replaceable rule set keeps, and the single-kind rule tests.

A rule set is a table with one row per term: ``rule_id``, ``clause``, ``kind`` (token, hashtag,
topic or author), ``term`` and ``exclude_retweets``. A rule holds when every clause has a matching
term and, if it excludes retweets, the post is not a retweet. Terms compare ignoring case.

Two equivalent plans are offered. The expression plan turns the rule set into one column
expression evaluated row by row, with no shuffle; it suits rule sets of up to a few thousand terms
and streams. The join plan explodes post features and joins them to the rule terms; it suits very
large rule sets (for example long author allow-lists) and needs no driver-side rule list.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorflow.functions import envelope as E
from tremorflow.functions import text as T
from tremorflow.session import bounded_broadcast

KINDS = ("token", "hashtag", "topic", "author")
# The expression plan inlines the rule terms; beyond this many it is not used.
MAX_INLINE_TERMS = 5_000


def normalized_rules(rules: DataFrame) -> DataFrame:
    """Distinct (rule_id, clause, kind, lower(term)) with the rule's retweet flag."""
    terms = rules.select("rule_id", "clause", F.lower("kind").alias("kind"),
                         F.lower("term").alias("term"), "exclude_retweets").dropDuplicates(
        ["rule_id", "clause", "kind", "term"])
    flags = rules.groupBy("rule_id").agg(F.bool_or("exclude_retweets").alias("rule_excludes"))
    return terms.join(flags, "rule_id").drop("exclude_retweets").withColumnRenamed(
        "rule_excludes", "exclude_retweets")


def post_features(env: Column) -> dict[str, Column]:
    """The lower-cased values each kind of term is compared with."""
    data = env["data"]
    return {
        "token": T.tokens(data["text"]),
        "hashtag": T.hashtags(data["text"]),
        "topic": F.transform(data["context_annotations"], lambda a: F.lower(a["entity"]["name"])),
        "author": F.array(F.lower(E.author_user(env)["username"])),
    }


def collect_rule_set(rules: DataFrame, limit: int | None = MAX_INLINE_TERMS) -> list | None:
    """The normalized rule rows, or None when the set has more than ``limit`` term rows (no limit: None).

    The rule set is a small configuration table; at most ``limit + 1`` rows are read, and copies
    are folded here rather than with a shuffle."""
    raw = rules.select("rule_id", "clause", "kind", "term", "exclude_retweets")
    raw = (raw if limit is None else raw.limit(limit + 1)).collect()
    if limit is not None and len(raw) > limit:
        return None
    excludes: dict = {}
    for r in raw:
        excludes[r["rule_id"]] = excludes.get(r["rule_id"], False) or bool(r["exclude_retweets"])
    seen = set()
    rows = []
    for r in raw:
        kind = r["kind"].lower() if r["kind"] is not None else None
        term = r["term"].lower() if r["term"] is not None else None
        key = (r["rule_id"], r["clause"], kind, term)
        if key in seen:
            continue
        seen.add(key)
        rows.append({"rule_id": r["rule_id"], "clause": r["clause"], "kind": kind, "term": term,
                     "exclude_retweets": excludes[r["rule_id"]]})
    return rows


def _any_term(feature: Column, terms: list[str]) -> Column:
    if not terms:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(feature, F.array(*[F.lit(t) for t in sorted(terms)])), F.lit(False))


def rule_conditions(rows: list, env: Column | None, apply_retweet_flag: bool = True,
                    feats: dict[str, Column] | None = None, retweet: Column | None = None) -> dict[int, Column]:
    """One boolean column per rule id from collected rule rows; features come from ``env`` unless
    precomputed columns are given."""
    feats = feats if feats is not None else post_features(env)
    retweet = retweet if retweet is not None else E.is_retweet(env)
    by_rule: dict[int, dict[int, dict[str, list[str]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    excludes: dict[int, bool] = {}
    for r in rows:
        excludes[r["rule_id"]] = bool(r["exclude_retweets"])
        clause = by_rule[r["rule_id"]][r["clause"]]  # a clause without a usable term stays, and never holds
        if r["kind"] in feats and r["term"] is not None:
            clause[r["kind"]].append(r["term"])
    conds: dict[int, Column] = {}
    for rule_id in sorted(excludes):
        clauses = by_rule.get(rule_id)
        if not clauses:  # a rule without a usable term never holds
            conds[rule_id] = F.lit(False)
            continue
        cond = F.lit(True)
        for clause in sorted(clauses):
            any_kind = F.lit(False)
            for kind, terms in sorted(clauses[clause].items()):
                any_kind = any_kind | _any_term(feats[kind], terms)
            cond = cond & any_kind
        if apply_retweet_flag and excludes[rule_id]:
            cond = cond & ~retweet
        conds[rule_id] = cond
    return conds


def matched_rule_ids(rows: list, env: Column | None, feats: dict[str, Column] | None = None,
                     retweet: Column | None = None) -> Column:
    """Ascending ids of the rules that hold for the envelope; an empty array when none."""
    conds = rule_conditions(rows, env, feats=feats, retweet=retweet)
    if not conds:
        return F.array().cast("array<int>")
    return F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in sorted(conds.items())]))


FEATURE_COLUMNS = {k: f"_f_{k}" for k in KINDS}


def with_features(posts: DataFrame) -> DataFrame:
    """Add the token, hashtag, topic and author features and the retweet flag as columns, computed
    once per row: a one-element generator keeps later filters from re-evaluating them."""
    feats = post_features(F.col("env"))
    packed = F.struct(*[feats[k].alias(c) for k, c in FEATURE_COLUMNS.items()],
                      E.is_retweet(F.col("env")).alias("_f_rt"))
    return posts.select("*", F.inline(F.array(packed)))


def with_rule_ids(posts: DataFrame, rows: list) -> DataFrame:
    """Every post with ``rule_ids`` (empty when no rule holds); evaluated per row, no shuffle."""
    feats = {k: F.col(c) for k, c in FEATURE_COLUMNS.items()}
    ids = matched_rule_ids(rows, None, feats=feats, retweet=F.col("_f_rt"))
    return with_features(posts).withColumn("rule_ids", ids).drop(*FEATURE_COLUMNS.values(), "_f_rt")


def match_rules_expr(posts: DataFrame, rows: list) -> DataFrame:
    """Posts that some rule keeps, with ``rule_ids``; evaluated per row, no shuffle."""
    return with_rule_ids(posts, rows).filter(F.size("rule_ids") > 0)


def match_rules_join(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """The join plan of :func:`match_rules_expr`; same rows, same ``rule_ids``."""
    ids = rule_hits(posts, rules).groupBy("post_id").agg(F.array_sort(F.collect_set("rule_id")).alias("rule_ids"))
    return posts.join(ids, "post_id")


def rule_hits(posts: DataFrame, rules: DataFrame, apply_retweet_flag: bool = True) -> DataFrame:
    """``post_id`` and ``rule_id`` of every rule that holds for a post.

    Post features are exploded and joined to the (size-checked, broadcast) rule terms; matches are
    grouped per post. With ``posts`` hash-partitioned by post id the groupings need no exchange.
    """
    norm = normalized_rules(rules)
    terms = bounded_broadcast(norm.select("kind", "term", "rule_id", "clause").distinct())
    need = bounded_broadcast(norm.groupBy("rule_id").agg(
        F.size(F.collect_set(F.coalesce("clause", F.lit(-1)))).alias("n_clauses"), F.first("exclude_retweets").alias("exclude_retweets")))
    feats = post_features(F.col("env"))
    def tag(kind: str):
        return lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("term"))

    tagged = F.flatten(F.array(*[
        F.transform(F.coalesce(feats[k], F.array().cast("array<string>")), tag(k)) for k in KINDS]))
    exploded = posts.select("post_id", E.is_retweet(F.col("env")).alias("retweet"),
                            F.explode(F.array_distinct(tagged)).alias("f")).select(
        "post_id", "retweet", "f.kind", "f.term")
    hits = exploded.join(terms, ["kind", "term"])
    barred = F.coalesce("exclude_retweets", F.lit(False)) & F.col("retweet") & F.lit(apply_retweet_flag)
    return (hits.groupBy("post_id", "rule_id")
            .agg(F.size(F.collect_set(F.coalesce("clause", F.lit(-1)))).alias("clauses"), F.first("retweet").alias("retweet"))
            .join(need, "rule_id").filter((F.col("clauses") == F.col("n_clauses")) & ~barred).select("post_id", "rule_id"))


def match_rules(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Posts kept by any rule, with ascending distinct ``rule_ids``.

    ``posts`` needs ``post_id`` and the parsed envelope ``env``. Small rule sets are inlined as one
    expression; large ones use the join plan.
    """
    rows = collect_rule_set(rules)
    if rows is None:
        return match_rules_join(posts, rules)
    return match_rules_expr(posts, rows)


def all_posts_with_rule_ids(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Every post with its ``rule_ids`` (empty when no rule holds), by whichever plan suits the
    rule set's size."""
    rows = collect_rule_set(rules)
    if rows is not None:
        return with_rule_ids(posts, rows)
    ids = match_rules_join(posts, rules).select("post_id", "rule_ids")
    return posts.join(ids, "post_id", "left").withColumn(
        "rule_ids", F.coalesce("rule_ids", F.array().cast("array<int>")))


def keyword_rule_flags(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per post and token rule: whether every clause has a term equal to a token of the
    text. Retweets are not excluded here."""
    rules = rules.filter(F.lower("kind") == "token")
    rows = collect_rule_set(rules)
    if rows is None:
        held = rule_hits(posts, rules, apply_retweet_flag=False).withColumn("holds", F.lit(True))
        every = posts.select("post_id", F.explode(rules.select(F.collect_set("rule_id")).scalar()).alias("rule_id"))
        return every.join(held, ["post_id", "rule_id"], "left").select(
            F.col("post_id").alias("id"), F.col("rule_id").cast("int"), F.coalesce("holds", F.lit(False)).alias("holds"))
    conds = rule_conditions(rows, F.col("env"), apply_retweet_flag=False)
    pairs = F.array(*[F.struct(F.lit(r).cast("int").alias("rule_id"), c.alias("holds"))
                      for r, c in sorted(conds.items())])
    if not conds:
        pairs = F.array().cast("array<struct<rule_id:int,holds:boolean>>")
    return posts.select(F.col("post_id").alias("id"), F.inline(pairs))


def _has_any(posts: DataFrame, rules: DataFrame, kind: str) -> DataFrame:
    """id and whether any value of the post's ``kind`` is a term of that kind."""
    rules, feature = rules.filter(F.lower("kind") == kind), post_features(F.col("env"))[kind]
    rows = collect_rule_set(rules)
    if rows is not None:
        terms = sorted({r["term"] for r in rows if r["term"] is not None})
        return posts.select(F.col("post_id").alias("id"), _any_term(feature, terms).alias("holds"))
    terms = rules.select(F.lower("term").alias("term")).distinct()
    held = (posts.select("post_id", F.explode(feature).alias("term")).join(terms, "term", "left_semi")
            .select("post_id").distinct().withColumn("holds", F.lit(True)))
    return posts.select("post_id").join(held, "post_id", "left").select(
        F.col("post_id").alias("id"), F.coalesce("holds", F.lit(False)).alias("holds"))


def has_any_hashtag(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """id and whether the post carries any hashtag term."""
    return _has_any(posts, rules, "hashtag")


def has_any_topic(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """id and whether the post is annotated with any topic term."""
    return _has_any(posts, rules, "topic")


def from_any_author(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """id and whether the author's username is an author term."""
    return _has_any(posts, rules, "author")


def is_original(posts: DataFrame) -> DataFrame:
    """id and whether the post is not a retweet."""
    return posts.select(F.col("post_id").alias("id"), (~E.is_retweet(F.col("env"))).alias("original"))


def rule_match_counts(matched: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct posts per rule id of the rule set (0 for rules that keep nothing) and their share
    of all kept posts. One pass: each kept post also counts once under a NULL rule id, which gives
    the total; the share is taken over the handful of aggregated rows."""
    per = (matched.select("post_id", F.explode(F.concat(
        F.col("rule_ids").cast("array<int>"), F.array(F.lit(None).cast("int")))).alias("rule_id"))
        .groupBy("rule_id").agg(F.count("*").alias("posts")))
    listed = rules.select("rule_id").distinct().select(
        "rule_id", F.lit(0).cast("bigint").alias("posts"), F.lit(True).alias("_listed"))
    joined = (per.select("rule_id", "posts", F.lit(False).alias("_listed")).unionByName(listed)
              .groupBy("rule_id").agg(F.sum("posts").alias("posts"), F.bool_or("_listed").alias("_listed")))
    total = F.max(F.when(F.col("rule_id").isNull(), F.col("posts"))).over(Window.partitionBy(F.lit(0)))
    posts = F.coalesce("posts", F.lit(0)).cast("bigint")
    return (joined.withColumn("_total", F.coalesce(total, F.lit(0)))
            .filter(F.col("rule_id").isNotNull() & F.col("_listed"))
            .select("rule_id", posts.alias("posts"),
                    F.when(F.col("_total") > 0, posts / F.col("_total")).otherwise(F.lit(0.0)).alias("share")))

"""Complete "not modified" captures of a web archive from the response they refer to.

A crawler that asks for a page it already has may get status 304: no body, only a few headers. Such a
revisit belongs to the latest earlier full response of the same canonical URL. If their validators don't
contradict each other, the stored body stands, with those headers renewed that a 304 may renew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Headers that describe the stored body; a 304 doesn't renew them.
BODY_HEADERS = [
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]
BLOCK_MICROS = 3_600_000_000


def canonical_url(url: Column) -> Column:
    """Host, path and sorted query of a URL, without scheme, "www.", default port, fragment and tracking parameters."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda q: (q != "") & ~q.rlike("^(utm_|fbclid=|gclid=)"))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def _weak(tag: Column) -> Column:
    return F.regexp_replace(tag, r"^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit of ``records(record_id, url, time, status, headers, body)``.

    ``headers`` maps lower-case names to values. Returns record_id, url, refers_to, state, headers and body. The state is
    "resolved"; "changed" if ETag or Last-Modified of both records differ; or "missing" without a strictly
    earlier response (status 200), url or time. Only resolved rows have merged headers and a body. Of responses at the
    same time the largest record_id counts. Repeated revisits give repeated rows.

    A URL's captures are cut into hours; each hour passes its last response on to later ones, so that a URL with very many
    captures is spread over tasks. Bodies are only joined to the final references.
    """
    body_key = F.xxhash64("body", F.to_json("headers"))
    rows = records.select(
        "record_id", "url", "status", "headers", canonical_url(F.col("url")).alias("page"), F.unix_micros(F.col("time").cast("timestamp")).alias("at"), body_key.alias("body_key")
    ).withColumn("hour", F.floor(F.col("at") / BLOCK_MICROS))
    response = F.struct("at", "record_id", "body_key", F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified"))
    rows = rows.withColumn("response", F.when((F.col("status") == 200) & F.col("record_id").isNotNull(), response))
    earlier = Window.partitionBy("page", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    hours = rows.where("response is not null and page is not null and at is not null").groupBy("page", "hour").agg(F.max("response").alias("last"))
    # Every hour with captures gets the last response of the hours before it.
    known = rows.where("page is not null and at is not null").select("page", "hour").distinct().join(hours, ["page", "hour"], "left")
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    known = known.select("page", "hour", F.max("last").over(before).alias("before"))
    asked = rows.withColumn("within", F.max("response").over(earlier)).where("status = 304").join(known, ["page", "hour"], "left")
    usable = F.col("page").isNotNull() & F.col("at").isNotNull()
    asked = asked.withColumn("found", F.when(usable, F.coalesce("within", "before")))
    differs = F.coalesce(_weak(F.col("headers")["etag"]) != _weak(F.col("found.etag")), F.lit(False)) | F.coalesce(
        F.col("headers")["last-modified"] != F.col("found.modified"), F.lit(False)
    )
    state = F.when(F.col("found").isNull(), "missing").when(differs, "changed").otherwise("resolved")
    asked = asked.select(
        "record_id", "url", F.col("found.record_id").alias("refers_to"), state.alias("state"), F.col("headers").alias("renewed"),
        F.when(state == "resolved", F.col("found.body_key")).alias("body_key"), F.when(state == "resolved", F.col("found.record_id")).alias("of"),
    )
    stored = records.where("status = 200 and record_id is not null").select(F.col("record_id").alias("of"), body_key.alias("body_key"), F.col("headers").alias("stored"), "body")
    stored = stored.join(asked.select("of", "body_key").distinct(), ["of", "body_key"], "left_semi").dropDuplicates(["of", "body_key"])
    renewed = F.map_filter(F.coalesce("renewed", F.create_map().cast("map<string,string>")), lambda k, v: ~k.isin(BODY_HEADERS))
    kept = F.map_filter("stored", lambda k, v: ~F.map_contains_key(renewed, k))
    return asked.join(stored, ["of", "body_key"], "left").select(
        "record_id", "url", "refers_to", "state", F.map_concat(kept, renewed).alias("headers"), "body"
    )

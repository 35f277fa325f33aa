"""Lasting pseudonyms for the network addresses that stand for unregistered
editors."""

from __future__ import annotations

import hashlib
import hmac
import os
import secrets
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_FILE_SETTING = "spark.changelake.maskingKeyFile"
KEY_BYTES = 32
# Wiki user names can't hold a "#", and no address does.
PSEUDONYM_PREFIX = "anon#"

BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4 = rf"{BYTE}(?:\.{BYTE}){{3}}"
GROUPS = "[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"


def is_address(text: Column) -> Column:
    """Whether the whole text is an IPv4 address, or an IPv6 address in any of its
    written forms, without zone or prefix length. False for null."""
    # An IPv6 address may end in an IPv4 one, which stands for two groups.
    groups = F.regexp_replace(text, rf"(?<=:){IPV4}\z", "0:0")
    shortened = groups.rlike(rf"\A(?:{GROUPS}*)?::(?:{GROUPS}*)?\z") & (F.regexp_count(groups, F.lit("[0-9A-Fa-f]+")) <= 7)
    return F.coalesce(text.rlike(rf"\A{IPV4}\z") | groups.rlike(rf"\A{GROUPS}{{7}}\z") | shortened, F.lit(False))


def masking_key(spark: SparkSession) -> bytes:
    """The secret behind the pseudonyms, from the file that the session names in
    ``spark.changelake.maskingKeyFile``, or else from the user's settings folder.

    The first use makes the file, readable by its owner only. Whoever loses it gets
    other pseudonyms from then on. Only the program that plans the jobs reads it, so
    it needs no shared folder and must not lie in the lake."""
    settings = os.environ.get("XDG_CONFIG_HOME") or os.path.expanduser("~/.config")
    path = spark.conf.get(KEY_FILE_SETTING, None) or os.path.join(settings, "changelake", "masking.key")
    if not os.path.exists(path):
        os.makedirs(os.path.dirname(os.path.abspath(path)), mode=0o700, exist_ok=True)
        draft = f"{path}.{uuid.uuid4().hex}"
        with os.fdopen(os.open(draft, os.O_WRONLY | os.O_CREAT | os.O_EXCL, 0o600), "wb") as out:
            out.write(secrets.token_bytes(KEY_BYTES))
        try:
            os.link(draft, path)
        except FileExistsError:
            pass  # another job was first, and its key counts
        finally:
            os.remove(draft)
    with open(path, "rb") as source:
        key = source.read()
    if len(key) < KEY_BYTES:
        raise ValueError(f"{path} holds fewer than {KEY_BYTES} bytes")
    return key


def pseudonym(text: Column, key: bytes) -> Column:
    """A keyed hash of the text. It is computed in Python, because a key in a SQL
    expression would show in plans and event logs."""

    @F.pandas_udf("string")
    def keyed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else PSEUDONYM_PREFIX + hmac.new(key, t.encode(), hashlib.sha256).hexdigest()[:32])

    return keyed(text)


def mask_users(events: DataFrame, key: bytes) -> DataFrame:
    """Replace addresses in ``user`` by pseudonyms and add ``masked``, which tells
    where. Equal addresses get equal pseudonyms, so counts of users stay right, and
    a second pass changes nothing."""
    marked = events.withColumn("masked", is_address(F.col("user")))
    return marked.withColumn("user", F.coalesce(pseudonym(F.when(F.col("masked"), F.col("user")), key), "user"))

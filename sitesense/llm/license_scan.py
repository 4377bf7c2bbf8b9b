"""Licence statements in documents, found by ordered signature rules.

Each licence has a few signatures: an SPDX tag, a grant ("released under the ..."),
its full name and its identifier. A rule is only tried on texts that contain its
keyword, a word that each of its matches holds. Where detections overlap, one that lies inside another is dropped, so that
"GNU General Public License, version 3" isn't also an unversioned GPL; of equal
intervals the rule with the higher priority stays.

Everything runs as DataFrame expressions in the JVM."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, texts_of

# Phrases whose words must follow each other, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# What stands between words: all ASCII characters but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Label, keyword, full name and identifier (both as case-insensitive patterns). Every match
# has the keyword at the start of a word. Identifiers without it have their own, after a blank.
# No keyword may start with another.
V = r",?\s+v(?:ersion|er\.?|\.)?\s*"
GPL, LGPL, AGPL = (rf"GNU\s+{kind}General\s+Public\s+Licen[cs]e" for kind in ("", r"(?:Lesser|Library)\s+", r"Affero\s+"))
CC = r"Creative\s+Commons\s+Attribution"
LICENSES = (
    ("mit", "mit", r"MIT\s+Licen[cs]e", None),
    ("mit-0", "mit", r"MIT\s+No\s+Attribution(?:\s+Licen[cs]e)?", r"MIT-0"),
    ("apache-2", "apache", rf"Apache\s+(?:Software\s+)?Licen[cs]e{V}2(?:\.0)?", r"Apache-2(?:\.0)?"),
    ("apache-1.1", "apache", rf"Apache\s+(?:Software\s+)?Licen[cs]e{V}1\.1", r"Apache-1\.1"),
    ("apache-1", "apache", rf"Apache\s+(?:Software\s+)?Licen[cs]e{V}1\.0", r"Apache-1\.0"),
    ("gpl", "gnu", GPL, r"GNU\s+GPL"),
    ("gpl-1", "gnu", rf"{GPL}{V}1(?:\.0)?", r"GNU\s+GPL\s*v?1"),
    ("gpl-2", "gnu", rf"{GPL}{V}2(?:\.0)?", r"GNU\s+GPL\s*v?2"),
    ("gpl-2-or-later", "gnu", rf"{GPL}{V}2(?:\.0)?,?\s+or\s+(?:\(at\s+your\s+option\)\s+)?any\s+later", None),
    ("gpl-3", "gnu", rf"{GPL}{V}3(?:\.0)?", r"GNU\s+GPL\s*v?3"),
    ("gpl-3-or-later", "gnu", rf"{GPL}{V}3(?:\.0)?,?\s+or\s+(?:\(at\s+your\s+option\)\s+)?any\s+later", None),
    ("gpl-2", "gpl", r"GPL\s*v(?:ersion)?\s*2", r"GPL-2\.0(?:-only)?"),
    ("gpl-2-or-later", "gpl", r"GPL\s*v?2\s+or\s+later", r"GPL-2\.0-or-later|GPL-2\.0\+"),
    ("gpl-3", "gpl", r"GPL\s*v(?:ersion)?\s*3", r"GPL-3\.0(?:-only)?"),
    ("gpl-3-or-later", "gpl", r"GPL\s*v?3\s+or\s+later", r"GPL-3\.0-or-later|GPL-3\.0\+"),
    ("lgpl", "gnu", LGPL, r"GNU\s+LGPL"),
    ("lgpl-2", "gnu lgpl", rf"{LGPL}{V}2(?:\.0)?", r"LGPL-2\.0(?:-only|-or-later)?"),
    ("lgpl-2.1", "gnu", rf"{LGPL}{V}2\.1", r"GNU\s+LGPL\s*v?2\.1"),
    ("lgpl-3", "gnu", rf"{LGPL}{V}3(?:\.0)?", r"GNU\s+LGPL\s*v?3"),
    ("lgpl-2.1", "lgpl", r"LGPL\s*v(?:ersion)?\s*2\.1", r"LGPL-2\.1(?:-only|-or-later)?"),
    ("lgpl-3", "lgpl", r"LGPL\s*v(?:ersion)?\s*3", r"LGPL-3\.0(?:-only|-or-later)?"),
    ("agpl-3", "gnu", rf"{AGPL}(?:{V}3(?:\.0)?)?", None),
    ("agpl-3", "agpl", r"AGPL\s*v(?:ersion)?\s*3", r"AGPL-3\.0(?:-only|-or-later)?"),
    ("gfdl", "gnu", r"GNU\s+Free\s+Documentation\s+Licen[cs]e", r"GNU\s+FDL"),
    ("bsd", "bsd", r"BSD(?:-style)?\s+Licen[cs]e", None),
    ("bsd-0", "bsd 0bsd", r"(?:Zero|0)[\s-]+Clause\s+BSD(?:\s+Licen[cs]e)?", r"0BSD"),
    ("bsd-2", "bsd", r"(?:(?:Simplified|FreeBSD|2-Clause|Two-Clause)\s+)BSD(?:\s+Licen[cs]e)?", r"BSD[\s-]2[\s-]Clause"),
    ("bsd-3", "bsd", r"(?:(?:New|Revised|Modified|3-Clause|Three-Clause)\s+)BSD(?:\s+Licen[cs]e)?", r"BSD[\s-]3[\s-]Clause"),
    ("bsd-4", "bsd", r"(?:(?:Original|Old|4-Clause|Four-Clause)\s+)BSD(?:\s+Licen[cs]e)?", r"BSD[\s-]4[\s-]Clause"),
    ("bsd-3", "redistribution", r"Redistribution\s+and\s+use\s+in\s+source\s+and\s+binary\s+forms", None),
    ("mit", "permission", r"Permission\s+is\s+hereby\s+granted,\s+free\s+of\s+charge,\s+to\s+any\s+person", None),
    ("isc", "isc", r"ISC\s+Licen[cs]e", None),
    ("isc", "permission", r"Permission\s+to\s+use,\s+copy,\s+modify,\s+and(?:/or)?\s+distribute\s+this\s+software", None),
    ("mpl-1.1", "mozilla mpl", rf"Mozilla\s+Public\s+Licen[cs]e{V}1\.1", r"MPL-1\.1"),
    ("mpl-2", "mozilla", rf"Mozilla\s+Public\s+Licen[cs]e{V}2(?:\.0)?", None),
    ("mpl-2", "mpl", r"MPL\s*v?2(?:\.0)?", r"MPL-2\.0"),
    ("epl-1", "eclipse", rf"Eclipse\s+Public\s+Licen[cs]e(?:{V}|\s*-\s*v\s*)1(?:\.0)?", None),
    ("epl-2", "eclipse", rf"Eclipse\s+Public\s+Licen[cs]e(?:{V}|\s*-\s*v\s*)2(?:\.0)?", None),
    ("epl-1", "epl", r"EPL\s*v?1(?:\.0)?", r"EPL-1\.0"),
    ("epl-2", "epl", r"EPL\s*v?2(?:\.0)?", r"EPL-2\.0"),
    ("cddl-1", "licen cddl", r"Common\s+Development\s+and\s+Distribution\s+Licen[cs]e", r"CDDL-1\.[01]"),
    ("cpl-1", "licen cpl", r"Common\s+Public\s+Licen[cs]e", r"CPL-1\.0"),
    ("eupl-1.2", "licen eupl", r"European\s+Union\s+Public\s+Licen[cs]e", r"EUPL-1\.[12]"),
    ("artistic-1", "artistic", r"Artistic\s+Licen[cs]e(?:\s+1(?:\.0)?)?", r"Artistic-1\.0"),
    ("artistic-2", "artistic", r"Artistic\s+Licen[cs]e\s+2(?:\.0)?", r"Artistic-2\.0"),
    ("boost-1", "licen bsl", r"Boost\s+Software\s+Licen[cs]e", r"BSL-1\.0"),
    ("zlib", "zlib", r"zlib(?:/libpng)?\s+Licen[cs]e", None),
    ("unlicense", "unlicense", r"(?:The\s+)?Unlicense", None),
    ("public-domain", "domain", r"(?:placed\s+in(?:to)?|released\s+(?:in)?to|dedicated\s+to)\s+the\s+public\s+domain", None),
    ("wtfpl", "wtfpl", r"WTFPL(?:\s+Licen[cs]e)?", None),
    ("openssl", "openssl", r"OpenSSL\s+Licen[cs]e", None),
    ("python-2", "licen psf", r"P(?:ython|SF)\s+(?:Software\s+Foundation\s+)?Licen[cs]e", r"PSF-2\.0"),
    ("php-3", "php", r"PHP\s+Licen[cs]e", r"PHP-3\.01?"),
    ("ofl-1.1", "licen ofl", r"SIL\s+Open\s+Font\s+Licen[cs]e", r"OFL-1\.1"),
    ("odbl-1", "licen odbl", r"Open\s+(?:Data\s+Commons\s+)?Open\s+Database\s+Licen[cs]e|Open\s+Database\s+Licen[cs]e", r"ODbL-1\.0"),
    ("cc0", "cc", r"CC0(?:\s+1\.0)?(?:\s+Universal)?", r"CC0-1\.0"),
    ("cc-by", "attribution", rf"{CC}(?:\s+\d\.\d)?", None),
    ("cc-by-sa", "attribution", rf"{CC}[\s-]+Share\s?Alike(?:\s+\d\.\d)?", None),
    ("cc-by-nd", "attribution", rf"{CC}[\s-]+No\s?Deriv(?:ative)?s?(?:\s+Works)?(?:\s+\d\.\d)?", None),
    ("cc-by-nc", "attribution", rf"{CC}[\s-]+Non-?\s?Commercial(?:\s+\d\.\d)?", None),
    ("cc-by-nc-sa", "attribution", rf"{CC}[\s-]+Non-?\s?Commercial[\s-]+Share\s?Alike(?:\s+\d\.\d)?", None),
    ("cc-by-nc-nd", "attribution", rf"{CC}[\s-]+Non-?\s?Commercial[\s-]+No\s?Deriv(?:ative)?s?(?:\s+\d\.\d)?", None),
    ("cc-by", "cc", r"CC[\s-]BY\s+\d\.\d", r"CC-BY-\d\.\d"),
    ("cc-by-sa", "cc", r"CC[\s-]BY[\s-]SA(?:[\s-]\d\.\d)?", None),
    ("cc-by-nd", "cc", r"CC[\s-]BY[\s-]ND(?:[\s-]\d\.\d)?", None),
    ("cc-by-nc", "cc", r"CC[\s-]BY[\s-]NC(?:[\s-]\d\.\d)?", None),
    ("cc-by-nc-sa", "cc", r"CC[\s-]BY[\s-]NC[\s-]SA(?:[\s-]\d\.\d)?", None),
    ("cc-by-nc-nd", "cc", r"CC[\s-]BY[\s-]NC[\s-]ND(?:[\s-]\d\.\d)?", None),
    ("all-rights-reserved", "reserved", r"Copyright[^\n]{0,80}?\bAll\s+rights\s+reserved", None),
)
# Identifiers that only count in SPDX tags, as they are common words or names otherwise.
TAGS = {"mit": "MIT", "isc": "ISC", "zlib": "Zlib", "openssl": "OpenSSL"}
GRANT = (r"(?:licen[cs]ed|released|distributed|published|available|provided|made\s+available)\s+under\s+"
         r"(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?")


def rules() -> list[dict]:
    """The signature rules, most certain first: tag, grant, name and identifier of
    every licence. ``priority`` orders rules that match the same text."""
    out = []
    for label, keywords, name, identifier in LICENSES:
        keyword, *own = keywords.split()
        tag = "|".join(filter(None, (identifier or name, TAGS.get(label))))
        forms = [(1.0, "spdx", rf"SPDX-License-Identifier:\s*(?:{tag})"), (0.95, keyword, f"{GRANT}(?:{name})"),
                 (0.8, keyword, f"(?:{name})"), (0.6, (own or [keyword])[0], f"(?:{identifier})" if identifier else None)]
        out += [{"keyword": word, "label": label, "certainty": certainty, "pattern": rf"(?i)\b{pattern}(?![\p{{L}}])"}
                for certainty, word, pattern in forms if pattern]
    out.sort(key=lambda rule: -rule["certainty"])
    return [rule | {"priority": i} for i, rule in enumerate(out)]


def rule_table(spark: SparkSession) -> DataFrame:
    """The rules as a table, a few hundred rows."""
    schema = "array<struct<keyword: string, label: string, certainty: double, pattern: string, priority: int>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rules())), schema)))


def phrase_places(text: Column, phrase: str) -> Column:
    """Word positions at which ``phrase`` starts. Texts without the phrase aren't cut
    into words."""
    parts = phrase.split()
    words = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"({WORD})"), 1)
    none = F.array().cast("array<int>")

    def starts(words: Column) -> Column:
        last = F.size(words) - len(parts)
        same = lambda i: F.forall(F.sequence(F.lit(0), F.lit(len(parts) - 1)), lambda k: F.get(words, i + k)
                                  == F.get(F.array(*map(F.lit, parts)), k))
        return F.when(last >= 0, F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                          lambda i: (F.get(words, i) == parts[0]) & same(i))).otherwise(none)

    found = text.rlike("(?i)" + GAP.join(parts))
    return F.when(found, F.element_at(F.transform(F.array(words), starts), 1)).otherwise(none)


def with_rules(docs: DataFrame, table: DataFrame) -> DataFrame:
    """Each text with the rules whose keyword it contains, found in one scan."""
    keywords = "|".join(sorted({rule["keyword"] for rule in rules()}))
    found = F.regexp_extract_all("text", F.lit(rf"(?i)\b({keywords})"), 1)
    keyed = docs.withColumn("keyword", F.explode(F.array_distinct(F.transform(found, F.lower))))
    return keyed.join(F.broadcast(table), "keyword")


def license_detections(docs: DataFrame) -> DataFrame:
    """Detections that stay after suppression: ``doc_id``, ``version`` (a hash of the
    text), ``label``, ``certainty``, and the characters ``begin`` to ``end`` they cover."""
    table = rule_table(docs.sparkSession)
    hits = (with_rules(docs.select("doc_id", F.xxhash64("text").alias("version"), "text"), table)
            .withColumn("found", F.regexp_extract_all("text", "pattern", F.lit(0))).where(F.size("found") > 0)
            .withColumn("before", F.split("text", F.col("pattern"), -1)))
    each = hits.select("doc_id", "version", "label", "certainty", "priority", F.posexplode(
        F.arrays_zip(F.transform("found", F.length).alias("size"),
                     F.transform(F.slice("before", F.lit(1), F.size("found")), F.length).alias("gap"))).alias("nth", "m"))
    rule = Window.partitionBy("doc_id", "version", "priority").orderBy("nth")
    spans = each.dropDuplicates(["doc_id", "version", "priority", "nth"]).select(
        "doc_id", "version", "label", "certainty", "priority",
        F.sum(F.col("m.gap") + F.col("m.size")).over(rule).alias("end"), F.col("m.size").alias("size"))
    spans = spans.withColumn("begin", F.col("end") - F.col("size"))
    earlier = (Window.partitionBy("doc_id", "version").orderBy("begin", F.desc("end"), "priority")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("covered", F.max("end").over(earlier))
            .where(F.col("covered").isNull() | (F.col("end") > F.col("covered")))
            .select("doc_id", "version", "label", "certainty", "begin", "end"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence labels per document. ``n_base``, ``first_word`` and ``last_word`` count
    and place the exact phrases (words count from 0, NULL if there are none),
    ``base_labels`` names them and ``labels`` adds those of the signature rules, both sorted
    and joined by commas. ``score`` is the certainty of the surest detection, 0 without
    any. NULL and empty texts have no words. Every input row gives one row."""
    docs = texts_of(docs)
    text = F.col("text")
    base = docs.select("doc_id", F.xxhash64("text").alias("version"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
                       *(phrase_places(text, phrase).alias(label) for phrase, label in PHRASES.items()))
    labels = [F.col(f"`{label}`") for label in PHRASES.values()]
    found = (license_detections(docs).groupBy(F.col("doc_id").alias("id"), F.col("version").alias("v"))
             .agg(F.collect_set("label").alias("more"), F.max("certainty").alias("certainty")))
    base_labels = F.filter(F.array(*(F.when(F.size(c) > 0, F.lit(label)) for c, label in zip(labels, PHRASES.values()))),
                           lambda x: x.isNotNull())
    places = F.concat(*labels)
    return base.join(found, base["doc_id"].eqNullSafe(found["id"]) & (base["version"] == found["v"]), "left").select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base_labels, F.coalesce("more", F.array().cast("array<string>"))))), ",").alias("labels"),
        F.greatest(F.when(F.size(places) > 0, 1.0).otherwise(0.0), F.coalesce("certainty", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))

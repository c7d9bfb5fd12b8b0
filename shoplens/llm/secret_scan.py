"""Credentials in documents, with a random forest that sorts out false findings.

Any long run of letters and digits with a digit in it may be a secret, and so may
whatever is assigned to a credential's name, stands in a tag of such a name or
follows "Bearer"; private keys are taken as whole blocks.  Most are card numbers, identifiers,
file names or settings.  A forest decides from the candidate's
length, how often its characters change kind, how much of it is dictionary words,
the words beside it and the path of its document.  It is trained on labelled
findings.  All steps are column expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

CANDIDATE = r"[A-Za-z0-9_+/-]{16,}"
WITH_DIGIT = rf"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9]){CANDIDATE}"
CREDENTIAL_WORDS = r"(?i)(passw|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth|bearer)"
CREDENTIAL_NAME = (
    r"(?=[acpstACPST])(?i:passw|passphrase|pwd|secret(?!ar)|token|api.?key|access.?key|private.?key|credential|auth(?!or(?!i[sz])))[\w.-]{0,60}")
# What stands before a value that is assigned to a credential's name.
ASSIGNED_TO = rf"""{CREDENTIAL_NAME}["'\]]{{0,2}}[ \t]{{0,9}}(?:=>|:=|[=:]{{1,2}})[ \t]{{0,9}}["']?(?i:(?:bearer|basic|token)[ \t]+)?"""
TAGGED_AS = rf"{CREDENTIAL_NAME}(?<=<[\w:.-]{{1,120}})(?:\s[^<>]{{0,300}})?>\s{{0,50}}(?:<!\[CDATA\[)?"
BEARER = r"(?i:bearer)[ \t]+(?=[\w.~+/-]{8})"
TAGGED = r"(?<=>\s{0,50}|<!\[CDATA\[)[^<>\s](?:[^<>]*[^<>\s])?(?=\s*(?:\]\]>\s*)?</)"
# A private key up to its end mark, or as far as its lines go where that is missing.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----(?:[^-]*+(?:-(?!----)[^-]*+){0,50}-----END [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----"
    r"|(?:\s+[A-Za-z0-9+/=]{16,}){0,400})")
# All between quotes, or all up to white space, a quote, a tag or the next setting, without closing punctuation.
BARE = r"""(?=[^\s"'<>])[^\s"'<>&,;]*(?:[&,;](?![\w.-]+=)[^\s"'<>&,;]*){0,50}(?<![.,;:)\]}])"""
ASSIGNED = rf"""{PRIVATE_KEY}|{TAGGED}|(?<=")[^"\n]+(?=")|(?<=')[^'\n]+(?=')|{BARE}"""
# A run that itself holds the name of a setting is no value.
RUN = WITH_DIGIT.replace(CANDIDATE, rf"(?={CANDIDATE})(?![\w+/-]*?{ASSIGNED_TO}[^\s=]){CANDIDATE}")
NAMED_VALUE = rf"(?:{ASSIGNED_TO}|{TAGGED_AS}|{BEARER})({ASSIGNED})"
FOUND = rf"(?:{NAMED_VALUE}|({PRIVATE_KEY}|{RUN}))"
# Values that stand for another or for none.
NO_VALUE = (
    r"^(?:(?i:true|false|null|none|nil|undefined|yes|no|required|optional)|\$?\{.*|\$\(.*|\$[A-Z_]+|%\w+%|<.*|[*•.?_x|>-]+"
    r"|[\w.]+\(.*)$")
EXAMPLE_WORDS = r"(?i)(?<![a-z])(examples?|samples?|dummy|placeholder|fixtures?|mock|tests?|demo|templates?)(?![a-z])"
# The name that what follows is assigned to.
ASSIGNED_NAME = r"""([\w.-]+)["'\]]*\s*[=:]+>?\s*["']*$"""
# Key formats of well-known services.
ISSUED_KEYS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|xox[abprs]-[0-9A-Za-z-]{10,}|sk_live_[0-9A-Za-z]{16,})$"
# Words that people put into made-up or descriptive values.
DICTIONARY = (
    "access", "admin", "api", "auth", "change", "client", "config", "data", "default", "demo", "dummy", "example", "file",
    "here", "image", "insert", "key", "local", "name", "page", "pass", "password", "placeholder", "private", "public",
    "report", "sample", "secret", "server", "service", "test", "token", "user", "value", "version", "word", "your")

FEATURES = [
    "length", "changes", "digit_share", "capital_share", "dictionary_share", "named", "named_before",
    "assigned", "issued", "no_value", "example_named", "example_path"]


def candidates(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, text_hash, path, word, value, named, lead): every possible secret.

    ``word`` counts the words of the text before it, ``lead`` has the last
    characters before it, and ``named`` says whether it is assigned to a
    credential's name, in a tag of such a name or after "Bearer".
    """
    # Each match goes on from the end of the last, so that together they hold the text up to the last value.
    parts = [F.regexp_extract_all("text", F.lit(rf"(?s)\G.*?{FOUND}"), F.lit(group)).alias(name)
             for group, name in enumerate(["upto", "assigned", "run"])]
    path = F.coalesce(F.col("source"), F.lit("")) if "source" in documents.columns else F.lit("")
    found = documents.select("doc_id", path.alias("path"), "text").where(F.col("text").rlike(FOUND)).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "path", *parts)
    gaps = F.transform("upto", lambda part: F.size(F.split(part, r"\s+")) - 1)
    ends = F.aggregate(gaps, F.array(F.lit(0)), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
    each = found.withColumn("words", ends).select(
        "doc_id", "text_hash", "path", F.explode(F.arrays_zip("upto", "assigned", "run", "words")).alias("f"))
    value = F.concat("f.assigned", "f.run")
    lead = F.left("f.upto", F.length("f.upto") - F.length(value))
    return each.where(F.length(value) > 0).select(
        "doc_id", "text_hash", "path", (F.col("f.words") + F.size(F.split(lead, r"\s+")) - 1).alias("word"), value.alias("value"),
        (F.length("f.assigned") > 0).alias("named"), F.right(lead, F.lit(200)).alias("lead"))


def described(found: DataFrame) -> DataFrame:
    """Candidates with the forest's features."""
    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("double")

    size = F.length("value").cast("double")
    near = F.regexp_extract("lead", r"(?:\S+\s+){0,2}\S*$", 0)
    name = F.regexp_extract("lead", ASSIGNED_NAME, 1)
    # A single word after "Bearer" or a colon and a space is prose.
    prose = F.col("value").rlike(r"^\p{L}\p{Ll}*$") & F.col("lead").rlike(r"(?i)(:|bearer)\s+$")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    left = F.regexp_replace(F.lower("value"), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    return found.select(
        *(c for c in found.columns if c != "named"), size.alias("length"), (F.length(kinds) / size).alias("changes"),
        (F.length(F.regexp_replace("value", "[^0-9]", "")) / size).alias("digit_share"),
        (F.length(F.regexp_replace("value", "[^A-Z]", "")) / size).alias("capital_share"),
        (1 - F.length(left) / size).alias("dictionary_share"),
        flag(F.col("named")).alias("named"), flag(near.rlike(CREDENTIAL_WORDS)).alias("named_before"),
        flag(F.col("lead").rlike(r"""[=:]\s*["']?$""")).alias("assigned"), flag(F.col("value").rlike(f"{ISSUED_KEYS}|^{PRIVATE_KEY}$")).alias("issued"),
        flag(F.col("value").rlike(NO_VALUE) | prose).alias("no_value"),
        flag(F.concat_ws(" ", name, "value").rlike(EXAMPLE_WORDS)).alias("example_named"),
        flag(F.col("path").rlike(EXAMPLE_WORDS)).alias("example_path"))


def labelled_by_form(found: DataFrame) -> DataFrame:
    """Described candidates labelled by rule, for use until people have reviewed findings.

    A secret is a private key, a value in a known service's format, or one assigned
    to a credential's name, in a tag of such a name or after "Bearer"; the latter not if it is digits alone or mostly dictionary
    words, if it stands for another value or for none, or if it or its name calls
    itself an example.
    """
    named = (F.col("named") > 0) | (F.col("assigned") > 0) & (F.col("named_before") > 0)
    plausible = (F.col("digit_share") < 1) & (F.col("dictionary_share") < 0.5) & (F.col("example_named") + F.col("no_value") == 0)
    return found.withColumn("label", ((F.col("issued") > 0) | named & plausible).cast("double"))


def training_sample(examples: DataFrame, rows_per_label: int) -> DataFrame:
    """Up to ``rows_per_label`` distinct values of each label, chosen by a hash of the value.

    Secrets are rare and some values have very many copies; neither keeps a label
    out of the sample.
    """
    once = examples.groupBy("label", "value").agg(F.min(F.struct(*FEATURES)).alias("f")).select("label", "value", "f.*")
    once = stored(once, "examples")
    harmless, secrets = (
        once.where(F.col("label") == label).orderBy(F.xxhash64("value"), "value").limit(rows_per_label) for label in (0, 1))
    return harmless.unionByName(secrets)


def scan(documents: DataFrame, labelled: DataFrame | None = None, training_rows: int = 50_000, trees: int = 20,
         threshold: float = 0.5, seed: int = 7) -> DataFrame:
    """Rows (doc_id, word, value, score, is_secret, text_hash), one per candidate in any text.

    ``labelled`` has described candidates with a label of 0 or 1; without it, the
    documents' own candidates are labelled by form.  The forest is trained on up to
    ``training_rows`` distinct values of each label; every candidate is scored.  Null and empty texts have none.  Repeated rows give repeated findings,
    and a ``source`` column is read as the path.  With labels of one kind only,
    that label is every score.
    """
    # The steps below read the candidates several times; stored, the texts are searched only once.
    found = stored(described(candidates(documents)).select("doc_id", "text_hash", "word", "value", *FEATURES), "candidates")
    examples = (labelled_by_form(found) if labelled is None else labelled).where("label is not null")
    sample = stored(training_sample(examples, training_rows), "labelled")
    training = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
    labels = sorted(r["label"] for r in sample.select("label").distinct().collect())
    if len(labels) < 2:
        scored = found.withColumn("score", F.lit(float(labels[0]) if labels else 0.0))
    else:
        # Every tree sees all rows, so that none misses the few of a rare label; they differ in the features they may split by.
        forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed, bootstrap=False).fit(training)
        scored = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)).withColumn(
            "score", vector_to_array("probability")[1])
    return scored.select("doc_id", "word", "value", "score", (F.col("score") >= threshold).alias("is_secret"), "text_hash")


def masked(documents: DataFrame, findings: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every found secret replaced in their texts; columns and other rows stay as they are.

    Short secrets are replaced only where they are no part of a longer word.  Findings belong to
    a document's id and text, so rows without an id, or with a repeated one, are masked like any other.
    """
    key = ["doc_id", "text_hash"]
    values = findings.where("is_secret").groupBy(*(F.col(c).alias(f"_{c}") for c in key)).agg(
        F.array_sort(F.collect_set("value"), lambda a, b: F.length(b) - F.length(a)).alias("_secrets"))
    literal = mask.replace("\\", r"\\").replace("$", r"\$")

    def clean(text: Column, secret: Column) -> Column:
        quoted = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
        return F.when(F.length(secret) < 16, F.regexp_replace(text, quoted, F.lit(literal))).otherwise(
            F.replace(text, secret, F.lit(mask)))

    same = (F.xxhash64("text") == F.col("_text_hash")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    return documents.join(values, same, "left").withColumn(
        "text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(F.aggregate("_secrets", F.col("text"), clean))).select(
        *documents.columns)

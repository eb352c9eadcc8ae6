"""URL filters: explicit rules first, then logistic regression on hashed character n-grams.

The model reads the host and the path as overlapping character n-grams, hashed
into a fixed number of features, and is trained from a small labelled URL table.
The labels do not depend on the rules, so the model judges what a host is called
and not which top-level domain or language it has.
"""

from __future__ import annotations

import itertools
import random
import string

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules of (verdict, host and path); a rule also fits subdomains and longer paths.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Most labelled rows used for training; more are thinned by hash, alike on every run.
MAX_LABELLED = 5_000
FEATURES = 1 << 18

#: Made-up names of ordinary hosts, in several languages.
ORDINARY_NAMES = """
    library museum garden-club weather city-council school-news river-valley recipes cooking history science-daily
    maths-forum physics open-source python-docs data-notes music-archive jazz-band film-review theatre poetry novels
    hiking mountain-huts cycling football-results chess train-times airport-info harbour travel-diary maps photo-album
    painting architecture carpentry knitting pottery bakery farm-shop bookshop hospital clinic-hours family-doctor
    university research-lab astronomy biology geology village-hall parish volunteers charity courthouse parliament
    election-results local-paper morning-post radio television wiki encyclopedia dictionary grammar translation
    startup engineering robotics electronics hardware software support helpdesk jobs careers insurance savings-bank
    stadtwerke bibliothek gartenbau nachrichten wetterdienst rathaus schule kochbuch wanderverein buchhandlung
    mairie librairie jardinage actualites meteo recettes ecole musee-municipal voyage cinema-quartier
    ayuntamiento noticias biblioteca-central cocina escuela jardines museo viajes deportes tiempo-hoy
    alphabet better-homes tibetan-art essex-walks unisex-salon specialists adventure readers-club roads address-book
    pillar pillow-shop spinning-wheel winter-sports window-frames free-library student-loans-advice tracks-and-trails
""".split()
#: Syllables of invented brand names; most ordinary hosts carry a name that no dictionary has.
SYLLABLES = """
    ba be bo bri ca co da de di do el en fa fi fo ga ge go ha he hi in ja jo ka ke ki ko la le li lo lu ma me mi mo mu na ne
    ni no nu on or pa pe po qua ra re ri ro ru sa se si so sta sto ta te ti to tra tri tu un va ve vi vo wa we wi ya yo za zo
""".split()
BRANDS = 170
#: Words that mark hosts for gambling, pills, adult content, advertising, dubious loans and link farms.
SPAM_NAMES = """
    casino casinos slots jackpot poker bets bet betting free-bets win-big win-money winner free-spins lottery lotto roulette
    viagra cialis pills cheap-pills cheap-meds weight-loss
    adult adult-video xxx porn sex sexy cams webcam-girls escorts
    ads ad-server click-ads popup-ads tracker track-clicks banner-ads
    loans payday-loans free-money get-rich free-iphone claim-prize
    spam spam-links spam-blog mass-spam link-farm seo-links buy-followers replica-watches cheap-replica
    sofortkredit wetten potenzpillen gratis-casino pilules apuestas pastillas prestamos-rapidos
""".split()
DOMAINS = ("com", "net", "org")
LANGUAGES = ("en", "de", "fr", "es")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for NULL and for texts without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(whole, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(whole, pattern, 2)


def _longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as (rule, verdict); NULL if none does."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _with_ngrams(urls: DataFrame) -> DataFrame:
    """Add ``ngrams``: all three and four characters in a row of host and path, each marked."""

    def runs(text: Column, mark: str, n: int) -> Column:
        at = F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1)))
        return F.transform(at, lambda i: F.concat(F.lit(mark), F.substr(text, i, F.lit(n))))

    host, path = F.concat(F.lit("^"), "host", F.lit("$")), F.concat("path", F.lit("$"))
    return urls.withColumn("ngrams", F.concat(*(runs(t, m, n) for t, m in ((host, "h:"), (path, "p:")) for n in (3, 4))))


def brand_names(n: int = BRANDS, seed: int = 1) -> list[str]:
    """Invented names of two to four syllables or of three consonants."""
    rng = random.Random(seed)
    letters = "bcdfghklmnprstvwz"
    return [
        "".join(rng.choices(letters, k=3)) if i % 5 == 0 else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        for i in range(n)
    ]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small made-up table of ``url`` and ``verdict``: spam hosts to block, ordinary ones to allow.

    Every name occurs once under each top-level domain and in each language, so
    neither says anything about the verdict.  It stands alone or beside an
    ordinary name, with or without a hyphen, so one spam word is enough to block.
    """
    ordinary = ORDINARY_NAMES + brand_names()
    rows = []
    for verdict, names in (("allow", ordinary), ("block", SPAM_NAMES)):
        for i, name in enumerate(names):
            for j, (domain, lang) in enumerate(itertools.product(DOMAINS, LANGUAGES)):
                other = ordinary[(7 * i + 11 * j + 1) % len(ordinary)]
                host = (name, f"{name}-{other}", f"{other}{name}", f"{name}{other}")[(i + j + j // 4) % 4]
                prefix, ending = ("", "www.", "m.", "blog.")[(i + j // 4 + j) % 4], ("", "/", ".html")[(i + j // 3) % 3]
                number = 1 + (7919 * (12 * i + j)) % 9973
                rows.append((f"https://{prefix}{host}.example.{domain}/{lang}/{number}{ending}", verdict))
    return spark.createDataFrame(rows, "url string, verdict string")


def train_url_model(labelled: DataFrame, max_labelled: int = MAX_LABELLED, url: str = "url") -> PipelineModel:
    """Fit the model from a table of ``url`` and ``verdict`` (allow or block).

    At most ``max_labelled`` distinct rows are used.  Both verdicts must occur.
    """
    host, path = host_and_path(F.col(url))
    rows = (
        labelled.where(F.col("verdict").isin("allow", "block"))
        .select(host.alias("host"), path.alias("path"), (F.col("verdict") == "block").cast("double").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("host", "path"), "label")
        .limit(max_labelled)
    )
    counting = HashingTF(inputCol="ngrams", outputCol="counts", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(featuresCol="counts", maxIter=30, regParam=0.002)
    return PipelineModel([counting, regression.fit(counting.transform(_with_ngrams(rows)))])


def judge_urls(
    pages: DataFrame,
    model: PipelineModel,
    rules: tuple[tuple[str, str], ...] = RULES,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` to every row.

    The longest fitting rule decides, and the model where none fits.  A NULL url
    or one without ``://`` has empty host and path and is left to the model.
    Input columns of these names are replaced; repeated rows are judged alike.
    """
    added = ["host", "path", "rule", "block_probability", "verdict"]
    host, path = host_and_path(F.col(url))
    row = F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("row")
    split = pages.select(row, host.alias("host"), path.alias("path"))
    scored = model.transform(_with_ngrams(split)).withColumn("fitting", _longest_rule(F.col("host"), F.col("path"), rules))
    probability = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select(
        *(F.col("row")[c].alias(c) for c in pages.columns if c not in added),
        "host",
        "path",
        F.col("fitting.rule").alias("rule"),
        probability.alias("block_probability"),
        F.coalesce("fitting.verdict", F.when(probability >= 0.5, "block").otherwise("allow")).alias("verdict"),
    )

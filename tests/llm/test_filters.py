"""Tests for toxicity scoring and URL reputation."""

import itertools
import math
import random
import string
import zlib
from collections import defaultdict
from importlib.resources import files

import duckdb
import pytest
import regex
from pyspark.sql import functions as F

from reelwright.llm import queries, toxicity, url_reputation
from reelwright.llm.kernels.noisy_or import NoisyOrModel
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    read_rows,
    settings,
    collect_sorted_tuples,
)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, tables_dir).collect()
    }
    assert len(scored) == len(read_rows(tables_dir, "documents"))
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) == bool(
            row.offending
        )
    labelled = (
        (label["toxic"], scored[label["doc_id"]])
        for label in read_rows(tables_dir, "labels")
    )
    pairs = [(toxic, row.predicted) for toxic, row in labelled if row.held_out]
    # About 5% of toxic labels are on garbled texts with no insult left, which caps the achievable recall.
    assert pairs.count((1, 1)) / (pairs.count((1, 1)) + pairs.count((1, 0))) >= 0.95
    assert pairs.count((1, 1)) / (pairs.count((1, 1)) + pairs.count((0, 1))) >= 0.95


def reference_verdict(text: str | None, model: NoisyOrModel) -> tuple:
    weights = dict(zip(model.stems, model.weights))
    decisive = set(itertools.compress(model.stems, model.decisive))
    boundaries = [
        0,
        *(match.end() for match in regex.finditer(r"[.!?][ \t-\r]|\n", text or "")),
        None,
    ]
    segments = [
        (start, (text or "")[start:stop])
        for start, stop in itertools.pairwise(boundaries)
    ]
    segments, sentences = [
        (start, segment)
        for start, segment in segments
        if regex.search(r"[\p{L}\p{N}]", segment)
    ], []
    for start, segment in segments:
        words = regex.findall(r"[\p{L}\p{N}]+", segment.lower())
        stems = [
            stem
            for word in words
            for stem in (f"{word}$", *(word[:n] for n in range(3, min(10, len(word)))))
        ]
        length_penalty = (
            0
            if decisive & set(stems)
            else model.length_weight * math.log(len(segments))
        )
        odds = math.exp(
            model.bias + length_penalty + sum(weights.get(stem, 0) for stem in stems)
        )
        sentences.append((start, segment.rstrip(), odds / (1 + odds)))

    def noisy_or(subset: list[tuple]) -> float:
        return 1.0 - math.prod(1 - score for *_, score in subset)

    ranked = sorted(sentences, key=lambda sentence: -sentence[2])
    toxic_prefixes = (
        ranked[:count]
        for count in range(len(ranked) + 1)
        if noisy_or(ranked[:count]) >= 0.3
    )
    offending = [sentence for sentence in sentences if sentence[2] >= 0.3] or sorted(
        next(toxic_prefixes, [])
    )
    return (
        noisy_or(sentences),
        int(noisy_or(sentences) >= 0.3),
        len(sentences),
        offending,
    )


def test_scores_and_offending_sentences_match_reference_noisy_or(spark):
    rng = random.Random(5)
    # The model and its insults are synthetic.
    model = NoisyOrModel(
        ["grob", "meh$", "zülch$"], [2.0, 0.5, 3.25], -4.0, -0.5, [True, False, False]
    )
    fragments = [
        "Grobnak",
        "grob",
        "ZÜLCH",
        "meh",
        "çà",
        "7",
        *"    ",
        ". ",
        ".",
        "!\t",
        "?\n",
        "\n",
        "… ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)
    ] + EDGE_CASE_TEXTS[:7]
    expected = [
        (doc_id, *reference_verdict(text, model)) for doc_id, text in enumerate(texts)
    ]
    assert sum(bool(row[4]) and row[4][0][2] < 0.3 for row in expected) > 20
    assert_same_rows(
        toxicity.score_documents(
            make_documents_df(spark, list(enumerate(texts))), model
        ),
        expected,
    )


def test_locates_offending_sentences_from_document_level_labels(spark):
    rng, rows, insults = random.Random(0), [], {}
    for doc_id in range(400):
        sentences = [
            f"Çà {generate_text(rng, 6, 300)}{rng.choice('.!?')}"
            for _ in range(rng.randrange(1, 12))
        ]
        if doc_id % 5 == 0:
            # The insults are synthetic.
            insults[doc_id] = (
                f"{generate_text(rng, 2, 300)} {rng.choice(['Grobnak', 'zülch'])}{doc_id} {generate_text(rng, 2, 300)}."
            )
            sentences.insert(rng.randrange(len(sentences) + 1), insults[doc_id])
        rows.append((doc_id, rng.choice(" \n").join(sentences)))
    labels = [(doc_id, int(doc_id in insults)) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (5, 1),
        (999, 1),
    ]
    labels = spark.createDataFrame(
        [*labels, *((500 + n, 0) for n in range(10))], "doc_id bigint, toxic int"
    )
    long_clean_text = " ".join(f"{generate_text(rng, 9, 300)}." for _ in range(50_000))
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        rows[1],
        (None, rows[2][1]),
        (600, long_clean_text),
    ]
    insults[601] = "GROBNAKS!"
    rows += [*edge_case_rows, (601, f"{long_clean_text} {insults[601]}")]

    docs = make_documents_df(spark, rows)
    model = toxicity.train(docs, labels)
    with settings(spark, LARGE_INPUT_CONF):
        assert toxicity.train(docs.repartition(5), labels) == model
    scored = toxicity.score_documents(docs, model).collect()
    texts = dict(rows)
    assert len(scored) == len(rows)
    assert {
        row.doc_id: row.offending[0].sentence for row in scored if row.predicted
    } == insults
    for row in scored:
        assert len(row.offending) == row.predicted and (
            row.n_sentences or row.score == 0
        )
        assert all(
            texts[row.doc_id].startswith(span.sentence, span.start)
            for span in row.offending
        )
    assert_same_rows(
        toxicity.drop_toxic_documents(docs, model),
        [(*row, *CONFLICTING_COLUMNS) for row in rows if row[0] not in insults],
    )


def test_unseen_words_sharing_an_insult_prefix_are_not_flagged(spark):
    rng = random.Random(1)
    # The insult is synthetic.
    rows = [
        (doc_id, f"{generate_text(rng, 9, 50)}." + " Grobnak." * (doc_id % 4 == 0))
        for doc_id in range(400)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(400)], "doc_id bigint, toxic int"
    )
    model = toxicity.train(make_documents_df(spark, rows), labels)
    unseen_docs = make_documents_df(
        spark, list(enumerate(["Grobnak!", "Groceries.", "Grobner bases."]))
    )
    assert collect_sorted_tuples(
        toxicity.score_documents(unseen_docs, model), "doc_id", "predicted"
    ) == [(0, 1), (1, 0), (2, 0)]


def test_large_toxic_near_duplicate_cluster_does_not_mask_other_insults(spark):
    rng = random.Random(2)
    # The texts and insults are synthetic. The near-duplicates contain about 9,000 stems with over 5M occurrences.
    duplicated_text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(1150)
    )
    rows = [
        (doc_id, f"{generate_text(rng, 9, 50)}." + " Zülch." * (doc_id % 10 == 0))
        for doc_id in range(400)
    ]
    rows += [
        (doc_id, f"{duplicated_text} {doc_id}. Grobnak.") for doc_id in range(400, 1000)
    ]
    expected = [
        (doc_id, int(doc_id >= 400 or doc_id % 10 == 0)) for doc_id in range(1000)
    ]
    docs = make_documents_df(spark, rows)
    labels = spark.createDataFrame(expected[100:], "doc_id bigint, toxic int")
    scored_df = toxicity.score_documents(docs, toxicity.train(docs, labels))
    assert_same_rows(scored_df.select("doc_id", "predicted"), expected)


def test_model_is_independent_of_uses_per_pass(spark):
    rng = random.Random(3)
    # The insults are synthetic.
    endings = ["Grobnak.", "Zülch.", *[""] * 6]
    docs = make_documents_df(
        spark,
        [(n, f"{generate_text(rng, 9, 50)}. {endings[n % 8]}") for n in range(80)],
    )
    labels = spark.createDataFrame(
        [(n, int(n % 8 < 2)) for n in range(80)], "doc_id bigint, toxic int"
    )
    model = toxicity.train(docs, labels)
    assert model.stems == ["grobnak$", "zülch$"]
    assert toxicity.train(docs, labels, uses_per_pass=1) == model


def test_max_bytes_limits_training_to_whole_documents_without_limiting_scoring(spark):
    rng = random.Random(6)
    # The insults are synthetic.
    short_rows = [
        (n, f"Çà {generate_text(rng, 9, 50)}." + " Grobnak." * (n % 4 == 0))
        for n in range(80)
    ]
    long_rows = [(n, "Zülch. " * 20_000 + f"Grobnak {n}.") for n in range(80, 120, 4)]
    expected = [(n, int(n % 4 == 0)) for n, _ in short_rows + long_rows]
    docs = make_documents_df(spark, short_rows + long_rows)
    labels = spark.createDataFrame(expected, "doc_id bigint, toxic int")
    model = toxicity.train(
        docs, labels, max_bytes=sum(len(text.encode()) for _, text in short_rows)
    )
    assert model == toxicity.train(make_documents_df(spark, short_rows), labels)
    assert_same_rows(
        toxicity.score_documents(docs, model).select("doc_id", "predicted"), expected
    )


def test_long_text_does_not_dilute_insults_or_accumulate_ambiguous_words(spark):
    rng = random.Random(4)

    def make_text(n_sentences: int, word: str = "", occurrences: int = 0) -> str:
        return " ".join(
            f"{generate_text(rng, 6, 300)} {word * (n < occurrences)}."
            for n in range(n_sentences)
        )

    # Both words are synthetic. The first is always an insult; the second is toxic only at high frequency.
    sizes = [rng.randrange(8, 40) for _ in range(60)]
    examples = [
        (make_text(size, "grobnak", size // 4), int(n % 20 > 0))
        for n, size in enumerate(sizes)
    ]
    examples += [(make_text(size, "zülch", size // 2), 1) for size in sizes]
    examples += [(make_text(60, "zülch", 1), 0) for _ in range(30)] + [
        (make_text(size), 0) for size in sizes * 10
    ]
    labels = spark.createDataFrame(
        [(n, toxic) for n, (_, toxic) in enumerate(examples)],
        "doc_id bigint, toxic int",
    )
    model = toxicity.train(
        make_documents_df(
            spark, [(n, example) for n, (example, _) in enumerate(examples)]
        ),
        labels,
    )

    long_clean_text = make_text(5000, "zülch", 10)
    texts = [
        "You grobnak.",
        f"{long_clean_text} You grobnak. {long_clean_text}",
        long_clean_text,
        make_text(10, "zülch", 5),
    ]
    scored = (
        toxicity.score_documents(
            make_documents_df(spark, list(enumerate(texts))), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored] == [1, 1, 0, 1]
    (standalone,), (embedded,) = scored[0].offending, scored[1].offending
    assert (embedded.sentence, embedded.score) == ("You grobnak.", standalone.score)


def test_scores_stay_low_without_toxic_training_examples(spark):
    docs = make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS)))
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.score_documents(docs, model).agg(F.max("score")).first()[0] < 0.05


def test_url_rules_match_reference_sql_without_python_udfs(spark, corpus_dir):
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
        expected = conn.execute(
            files("reelwright.llm").joinpath("url_rule_matches.sql").read_text()
        ).fetchall()
    assert_same_rows(
        verdicts_df.selectExpr(
            "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
        ),
        expected,
    )

    outcomes_df = url_reputation.label_pages(
        *(
            queries.read_table(spark, corpus_dir, table)
            for table in ("pages", "documents", "labels")
        )
    )
    assert 0.3 < outcomes_df.where("is_bad IS NOT NULL").count() / len(expected) < 0.6
    for df in (verdicts_df, outcomes_df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_url_rules_handle_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?to=http://x.org/fr/": ("example.net", "", None, "allow"),
        "://É.com:80/de/\nmore": ("É.com:80", "/de/\nmore", None, "allow"),
        "x://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        f"x://{'A.' * 10**5}net{'/b' * 10**5}?{'c' * 10**6}": (
            "a." * 10**5 + "net",
            "/b" * 10**5,
            "net/",
            "block",
        ),
    }
    rows = [(None, url, "", "") for url in [*cases] * 2]
    pages = spark.createDataFrame(
        rows, "page_id int, url string, host string, rule string"
    )
    empty_outcomes_df = spark.createDataFrame([], "url string, is_bad boolean")
    verdicts_df = url_reputation.classify_urls(
        pages, empty_outcomes_df, queries.URL_RULES
    )
    assert_same_rows(
        verdicts_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_label_pages_uses_worst_label_of_duplicate_documents(spark):
    docs = make_documents_df(
        spark,
        [
            *[(1, "a < b")] * 300,
            (2, "fine"),
            (3, "unlabelled"),
            (4, None),
            (None, "no id"),
        ],
    )
    labels = [
        *[(1, 1, 0)] * 300,
        (1, 0, None),
        (2, 1, 0),
        (2, None, None),
        (4, 0, 1),
        (None, 0, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    expected = {
        "<h1>Top</h1><p>a &lt;\nb</p>": True,
        "fine": False,
        "unlabelled": None,
        "no id": None,
        "": None,
    }
    expected["<p>f</p>" + "<br> " * 200_000 + "ine"] = False
    rows = [(article, f"<article>{article}</article>") for article in expected]
    pages = spark.createDataFrame([*rows, (None, None)], "url string, html string")
    with settings(spark, LARGE_INPUT_CONF):
        assert_same_rows(
            url_reputation.label_pages(pages, docs, labels),
            [*expected.items(), (None, None)],
        )


def test_host_reputation_shrinks_toward_domain_and_suffix_priors(spark):
    # The hosts and their outcomes are synthetic.
    baseline_hosts = itertools.product(range(3), range(12), ("test", "co.uk"))
    counts = {
        f"h{h}.site{d}.{suffix}": (40, (d + h) % 5) for h, d, suffix in baseline_hosts
    }
    counts |= {f"h{h}.junk.co.uk": (40, 36 + h) for h in range(4)}
    counts |= {
        f"h{h}.shop{d}.invalid": (40, 37 + h) for d in range(15) for h in range(2)
    }
    counts |= {"unlucky.site1.test": (1, 1), "rogue.site2.test": (3000, 2400)}
    counts |= {"10.0.0.1": (50, 0), "lucky.junk.co.uk": (1, 0)}
    outcome_rows = [
        (f"http://{host}/{n}", n < n_bad)
        for host, (n_pages, n_bad) in counts.items()
        for n in range(n_pages)
    ]
    expected = {
        "h0.site1.test": "allow",
        "unlucky.site1.test": "allow",
        "rogue.site2.test": "block",
        "h0.site2.test": "allow",
        "h0.junk.co.uk": "block",
        "user@new.junk.co.uk.:8080": "block",
        "new.unknown.co.uk": "allow",
        "new.unknown.invalid": "block",
        "new.unknown.example": "allow",
    }
    pages = spark.createDataFrame(
        [(1, f"https://{host}/") for host in expected], "page_id int, url string"
    )
    with settings(spark, LARGE_INPUT_CONF):
        outcome_rows += [(None, True), ("http://h0.site1.test", None)]
        outcomes_df = spark.createDataFrame(outcome_rows, "url string, is_bad boolean")
        verdicts_df = url_reputation.classify_urls(pages, outcomes_df, deviations=1)
        assert dict(collect_sorted_tuples(verdicts_df, "host", "verdict")) == expected
        bad_rates = dict(collect_sorted_tuples(verdicts_df, "host", "bad_rate"))
    assert bad_rates["h0.site1.test"] < bad_rates["unlucky.site1.test"] < 0.5
    assert bad_rates["rogue.site2.test"] == pytest.approx(0.8, abs=0.01)


def test_one_bad_domain_does_not_block_its_public_suffix(spark):
    # The hosts and their outcomes are synthetic.
    suffixes = ("co.kr", "gob.mx", "co.uk", "pages.host.test", "test")
    outcome_rows = [
        (f"http://h{h}.site{d}.test/", n <= d % 3)
        for h in range(3)
        for d in range(12)
        for n in range(40)
    ]
    outcome_rows += [
        (f"http://h{h}.spam.{suffix}/", True) for h in range(4) for suffix in suffixes
    ] * 40
    verdict_by_prefix = {"new.spam": "block", "innocent": "allow"}
    expected = {
        f"{prefix}.{suffix}": verdict
        for prefix, verdict in verdict_by_prefix.items()
        for suffix in suffixes
    }
    pages = spark.createDataFrame(
        [(1, f"https://{host}/") for host in expected], "page_id int, url string"
    )
    outcomes_df = spark.createDataFrame(outcome_rows, "url string, is_bad boolean")
    verdicts_df = url_reputation.classify_urls(
        pages, outcomes_df, suffixes=["pages.host.test", "kr"]
    )
    assert dict(collect_sorted_tuples(verdicts_df, "host", "verdict")) == expected


def reference_prior_strength(sibling_groups: list[list[tuple]]) -> float:
    """Estimate ``1 / intraclass correlation - 1`` by weighted method of moments over groups of ``(n_pages, n_bad)``."""
    excess_variance = scale = 0
    for group in filter(
        None, ([child for child in group if child[0]] for group in sibling_groups)
    ):
        children = [
            (n_pages / (n_pages + 10), n_pages, n_bad / n_pages)
            for n_pages, n_bad in group
        ]
        total_weight = sum(weight for weight, _, _ in children)
        mean = sum(weight * rate for weight, _, rate in children) / total_weight
        for weight, n_pages, rate in children:
            variance = mean * (1 - mean) * weight * (1 - weight / total_weight)
            excess_variance += weight * (rate - mean) ** 2 - variance / n_pages
            scale += variance * (1 - 1 / n_pages)
    return (
        min(max(scale / excess_variance - 1, 2), 1000) if excess_variance > 0 else 1000
    )


def reference_posteriors(counts: dict[tuple, tuple]) -> dict[tuple, tuple]:
    """Return posterior ``(alpha, beta)`` from ``(n_pages, n_bad)`` for each name at one level, keyed by DNS labels."""
    if () in counts:
        return {(): (1 + counts[()][1], 1 + counts[()][0] - counts[()][1])}
    sibling_groups = defaultdict(list)
    for name, node_counts in counts.items():
        sibling_groups[name[1:]].append(node_counts)
    strength = reference_prior_strength(list(sibling_groups.values()))

    def effective_counts(n_pages: float, n_bad: float) -> tuple[float, float]:
        return n_pages / (1 + (n_pages - 1) / (strength + 1)), n_bad / (
            1 + (n_pages - 1) / (strength + 1)
        )

    parent_counts = {
        name: tuple(map(sum, zip(*itertools.starmap(effective_counts, group))))
        for name, group in sibling_groups.items()
    }
    parent_posteriors = reference_posteriors(parent_counts)
    posteriors = {}
    for name, (n_pages, n_bad) in counts.items():
        alpha = parent_posteriors[name[1:]][0] - effective_counts(n_pages, n_bad)[1]
        concentration = (
            sum(parent_posteriors[name[1:]]) - effective_counts(n_pages, n_bad)[0]
        )
        correlation = 1 - (1 - 1 / (concentration + 1)) * (1 - 1 / (strength + 1))
        prior_strength = max(1 / correlation - 1, 2)
        posteriors[name] = (
            prior_strength * alpha / concentration + n_bad,
            prior_strength * (1 - alpha / concentration) + n_pages - n_bad,
        )
    return posteriors


def test_reputations_match_reference_three_level_posterior(spark):
    rng, counts = random.Random(6), {}
    # The hosts and their outcomes are synthetic.
    for suffix, base_rate in {
        "test": 0.1,
        "example": 0.3,
        "co.zz": 0.7,
        "invalid": 0.5,
    }.items():
        for domain in range(8):
            rate = rng.betavariate(9 * base_rate, 9 - 9 * base_rate)
            for host, pages in enumerate(
                rng.choices([0, 1, 6, 60], k=rng.randrange(1, 5))
            ):
                host_rate = rng.betavariate(0.1 + 6 * rate, 6.1 - 6 * rate)
                counts[f"h{host}", f"d{domain}", suffix] = pages, sum(
                    rng.random() < host_rate for _ in range(pages)
                )
    counts_by_url = {
        f"http://{'.'.join(name)}/": host_counts for name, host_counts in counts.items()
    }
    outcome_rows = [
        (url, n < n_bad)
        for url, (n_pages, n_bad) in counts_by_url.items()
        for n in range(n_pages)
    ]
    expected = []
    for name, (alpha, beta) in reference_posteriors(counts).items():
        rate = alpha / (alpha + beta)
        variance = alpha * beta / (alpha + beta) ** 2 / (alpha + beta + 1)
        lower_bound = max(rate - 2 * math.sqrt(variance), 0.0)
        expected.append(
            (
                ".".join(name),
                "block" if lower_bound > 0.5 else "allow",
                counts[name][0],
                rate,
                lower_bound,
            )
        )
    assert {row[1] for row in expected} == {"allow", "block"}
    pages = spark.createDataFrame(
        list(enumerate(counts_by_url)), "page_id int, url string"
    )
    verdicts_df = url_reputation.classify_urls(
        pages, spark.createDataFrame(outcome_rows, "url string, is_bad boolean")
    )
    assert_same_rows(verdicts_df.drop("page_id", "path", "rule"), expected)

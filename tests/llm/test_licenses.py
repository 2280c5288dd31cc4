"""Test license matching against an exhaustive sliding-window scan. The prose and custom licenses are synthetic."""

import random
from itertools import pairwise

from made_up import documents, prose, records, replace_random_words, stored
from support import collect_tuples

from wickline.llm import plans
from wickline.llm.license_templates import DEFAULT_TEMPLATES
from wickline.llm.licenses import BAND_ROWS, LicenseIndex, ScanRule, scan_licenses


def best_containment(template, text):
    template_bigrams = list(pairwise(template.split()))
    text_bigrams = list(pairwise(text.split()))
    window_size = int(ScanRule.stretch * len(template_bigrams))
    return max(
        len(set(template_bigrams) & set(text_bigrams[start : start + window_size]))
        for start in range(len(text_bigrams))
    ) / len(set(template_bigrams))


def test_lsh_bands_meet_miss_rate_for_every_template():
    for group in LicenseIndex(DEFAULT_TEMPLATES, ScanRule()).groups:
        for template in group.templates:
            assert (
                1 - template.least_similarity() ** BAND_ROWS
            ) ** group.bands <= ScanRule.miss_rate
            assert (
                group.stride >= 1 and template.reach + group.stride - 1 <= group.width
            )


def test_results_match_exhaustive_scan(spark):
    rng = random.Random(2)
    sizes = [2, 3, 5, 9, 17, 30, 41, 90, 170]
    templates = {f"own-{size}": [prose(("terms", size), size)] for size in sizes}
    texts, expected = [], {}
    for doc_id in range(270):
        name, (template,) = list(templates.items())[doc_id % len(sizes)]
        notice = replace_random_words(
            template, rng.randint(0, sizes[doc_id % len(sizes)] // 7), doc_id
        )
        texts.append(
            f"{prose(doc_id, rng.randrange(150))} {notice} {prose(-doc_id, rng.randrange(20))}"
        )
        if (
            containment := best_containment(template, texts[-1])
        ) >= ScanRule.containment:
            expected[doc_id, name] = containment
    result = records(scan_licenses(documents(spark, enumerate(texts)), templates))
    assert {
        (row["doc_id"], m["license"]): m["containment"]
        for row in result
        for m in row["matches"]
    } == expected
    assert 150 < len(expected) < 250


def test_distinguishes_related_licenses(spark):
    cases = [
        (name, text) for name, texts in DEFAULT_TEMPLATES.items() for text in texts
    ]
    comments = [
        "/* " + text.upper().replace("\n", "\n * ") + " */" for _, text in cases
    ]
    doc_texts = [
        f"{prose(n, n)}\n{comment} {prose(-n)}" for n, comment in enumerate(comments)
    ]
    result = records(
        scan_licenses(documents(spark, enumerate(doc_texts))).orderBy("doc_id")
    )
    assert [row["licenses"] for row in result] == [[name] for name, _ in cases]


def test_edge_cases(spark):
    long_text = f"Under the MIT License. {prose('long', 300_000)} © All rights reserved. All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, "reserved"),
        (5, long_text),
        *[(None, "CC BY 4.0")] * 2,
    ]
    docs = documents(spark, rows)
    result = scan_licenses(docs)
    expected = (
        [[]] * 4 + [["LicenseRef-All-Rights-Reserved", "MIT"]] + [["CC-BY-4.0"]] * 2
    )
    assert [
        licenses for _, licenses in collect_tuples(result, "doc_id", "licenses")
    ] == expected
    spans = [
        long_text[match["start"] : match["end"]]
        for match in records(result.filter("doc_id = 5"))[0]["matches"]
    ]
    assert spans == [
        "Under the MIT License",
        "All rights reserved",
        "All rights reserved",
    ]

    tied_df = scan_licenses(
        docs.filter("doc_id IN (3, 4)"),
        {"b": ["all rights"], "a": ["All rights!", "reserved", ""]},
    )
    assert collect_tuples(tied_df, "doc_id", "licenses") == [(3, ["a"]), (4, [])]
    assert scan_licenses(docs, {}).filter("size(matches) > 0").isEmpty()
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_plan_finds_license_notices(spark, tables):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    texts = stored(tables, "documents", "doc_id", "text")
    expected = {
        doc_id: [name for name, notice in notices.items() if notice in (text or "")]
        for doc_id, text in texts.items()
    }
    assert dict(
        collect_tuples(plans.license_matches(spark, tables), "doc_id", "licenses")
    ) == expected and any(expected.values())

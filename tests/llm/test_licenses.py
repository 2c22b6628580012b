import random
import re

from modelmill.llm.license_templates import Template, standard_templates
from modelmill.llm.licenses import scan_licenses
from modelmill.llm.queries import license_scan
from tests.llm.support import sort_by_id, documents, generate_text
from tests.support import get_physical_plan, run_sql


def get_license_text(name):
    return max(
        (
            template.text
            for template in standard_templates()
            if template.license == name
        ),
        key=len,
    )


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def brute_force_matches(text, templates, threshold):
    best_scores = {}
    for text_bigrams in map(bigrams, [text, *text.split("\n")]):
        candidates = [
            (bigrams(template.text), template.license) for template in templates
        ]
        neg_dice, name = min(
            (
                -2
                * len(text_bigrams & ref_bigrams)
                / (len(text_bigrams) + len(ref_bigrams)),
                name,
            )
            for ref_bigrams, name in candidates
        )
        if -neg_dice >= threshold:
            best_scores[name] = max(-neg_dice, best_scores.get(name, 0))
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


def test_detects_license_statements_notices_and_full_texts(spark):
    commented_license = "\n".join(
        f"# {line}" for line in get_license_text("Apache-2.0").splitlines()
    )
    cases = {
        f"{generate_text(0, 50_000)}\nReleased under the MIT licence.\n{generate_text(1, 20)}": [
            "MIT"
        ],
        f"Copyright (c) 2020 Someone Invented\n\n{get_license_text('BSD-3-Clause').upper()}": [
            "BSD-3-Clause"
        ],
        get_license_text("BSD-2-Clause").replace("COPYRIGHT HOLDER", "AUTHOR"): [
            "BSD-2-Clause"
        ],
        f"{commented_license}\n\n{generate_text(2, 400)}": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "Licensed under CC BY-NC 4.0.\n© 2021 Someone Invented. All rights reserved.": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "We discussed whether anything should ever be released under the MIT License at all.": [],
        "Licensed under the Bespoke License.": [],
        "": [],
        None: [],
    }
    rows = sort_by_id(scan_licenses(documents(spark, list(cases))))
    assert [[match["license"] for match in row["licenses"]] for row in rows] == list(
        cases.values()
    )
    assert (
        rows[0]["license"],
        rows[0]["license_category"],
        rows[0]["license_dice"],
    ) == ("MIT", "permissive", 1)
    assert rows[-1]["license"] is None


def test_size_and_cue_pruning_matches_brute_force(spark):
    rng = random.Random(0)
    vocabulary = generate_text(0, 12).replace("ß", "s").split()
    template_words = [rng.choices(vocabulary, k=rng.randint(2, 40)) for _ in range(20)]
    templates = [
        Template(f"L{i % 15}", "any", " ".join(words))
        for i, words in enumerate(template_words)
    ]

    def make_variant():
        words = rng.choice(template_words)
        return " ".join(
            words[rng.randrange(len(words) // 2) :]
            + rng.choices(vocabulary, k=rng.randrange(20))
        )

    texts = [f"{make_variant()}\n{make_variant()}" for _ in range(200)]
    rows = sort_by_id(scan_licenses(documents(spark, texts), templates, threshold=0.7))
    actual = [
        [(match["license"], match["dice"]) for match in row["licenses"]] for row in rows
    ]
    assert actual == [brute_force_matches(text, templates, 0.7) for text in texts]
    assert 50 < sum(map(bool, actual)) < 190


def test_report_detects_license_lines_without_python_udfs(spark, tables):
    license_by_keyword = {
        "MIT": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_by_keyword["rights reserved"] = "LicenseRef-All-Rights-Reserved"
    keywords = run_sql(
        tables,
        "SELECT regexp_extract(text, '(MIT) Lic|(Apache|GNU|BY-NC|rights reserved)') FROM documents ORDER BY doc_id",
    )
    report_df = license_scan(spark, tables)
    assert [row["license"] for row in sort_by_id(report_df)] == [
        license_by_keyword.get(keyword.removesuffix(" Lic"))
        for keyword in keywords[0].to_pylist()
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(report_df)
    )

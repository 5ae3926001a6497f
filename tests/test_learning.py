"""Tests that models outperform their baselines on held-out core projects, without label leakage."""

import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from grantgraph.learning import suggestions, topics
from grantgraph.operators.lineage import store
from grantgraph.plans import learning
from grantgraph.sources.tables import read_published
from grantgraph.sources.tables import read_published
from tests import odd_tables
from tests.brute_force import area_under_curve, normalize_key
from tests.compare import (
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
    run_reference_sql,
    table,
)


def is_held_out(core_project_num: str | None) -> bool:
    return core_project_num is not None and core_project_num.endswith(("0", "5"))


def get_top_candidates(data_dir: str) -> dict:
    candidates = collect_sorted_rows(
        run_reference_sql(data_dir, "lexicon_candidates"),
        "surface_key",
        "match_rank",
        "db",
        "id",
    )
    return {
        surface_key: (db, entry_id)
        for surface_key, rank, db, entry_id in candidates
        if rank == 1
    }


def test_institute_prediction_outperforms_majority_class_baseline(spark, small_dir):
    columns = (
        "application_id",
        "administering_ic",
        "core_project_num",
        "project_title",
    )
    examples = [
        row
        for row in collect_sorted_rows(
            run_reference_sql(small_dir, "current_projects"), *columns
        )
        if None not in row
    ]
    majority_class = Counter(
        row[1] for row in examples if not is_held_out(row[2])
    ).most_common(1)[0][0]
    predictions = collect_sorted_rows(learning.predict_institute(spark, small_dir))
    assert [row[:2] for row in predictions] == [
        row[:2] for row in examples if is_held_out(row[2])
    ]
    assert (
        mean(label == pred for _, label, pred in predictions)
        >= mean(label == majority_class for _, label, _ in predictions) + 0.4
    )


def test_spending_category_prediction_meets_auc_threshold(spark, large_dir):
    by_category = defaultdict(list)
    for _, category, label, score in collect_sorted_rows(
        learning.predict_spending_categories(spark, large_dir)
    ):
        assert 0 <= score <= 1
        by_category[category].append((label, score))
    records = connect_duckdb(large_dir).sql(
        "SELECT core_project_num, spending_categories_desc FROM project_records"
    )
    n_scored = sum(
        None in record or is_held_out(record[0]) for record in records.fetchall()
    )
    assert {len(rows) for rows in by_category.values()} == {n_scored}
    assert mean(map(area_under_curve, by_category.values())) >= 0.8


def test_patent_prediction_meets_auc_threshold(spark, large_dir):
    predictions = collect_sorted_rows(learning.predict_patent_outcome(spark, large_dir))
    outcomes = collect_sorted_rows(
        run_reference_sql(large_dir, "core_project_outcomes"),
        "core_project_num",
        "n_patents",
    )
    assert [row[:2] for row in predictions] == [
        (core, n > 0) for core, n in outcomes if is_held_out(core)
    ]
    assert area_under_curve([row[1:] for row in predictions]) >= 0.62


def test_acronym_disambiguation_outperforms_top_candidate_baseline(
    spark, small_dir, tmp_path
):
    surfaces = (
        connect_duckdb(small_dir)
        .sql("SELECT label_id, surface FROM sense_labels")
        .fetchall()
    )
    surface_keys = {label_id: normalize_key(surface) for label_id, surface in surfaces}
    top_candidates = get_top_candidates(small_dir)
    predictions = collect_sorted_rows(
        learning.disambiguate_mentions(spark, small_dir, str(tmp_path))
    )
    assert (
        mean(row[2:4] == row[4:] for row in predictions)
        >= mean(row[2:4] == top_candidates[surface_keys[row[0]]] for row in predictions)
        + 0.25
    )

    choices_df = read_published(
        spark,
        f"{tmp_path}/senses",
        "choices",
        "application_id LONG, record_no INT, surface_key STRING",
    )
    mentions = collect_sorted_rows(
        run_reference_sql(small_dir, "find_mentions"), *choices_df.columns
    )
    assert_rows(
        choices_df,
        {mention for mention in mentions if mention[2] in set(surface_keys.values())},
    )


def test_context_scoring_outperforms_weight_only_baseline(spark, large_dir, tmp_path):
    scored_matches = learning.score_matches_in_context(
        spark, large_dir, str(tmp_path)
    ).toArrow()
    conn = connect_duckdb(large_dir)
    mention_key = "application_id, record_no, field, start_pos"
    conn.register("found", scored_matches)
    for name in ("find_mentions", "ground_mentions"):
        conn.register(name, run_reference_sql(large_dir, name))
    conn.sql(
        f"""CREATE TABLE checked AS
            SELECT f.*, mention_text, surface_key, g.match_rank AS weight_rank
            FROM found f JOIN find_mentions USING ({mention_key})
            JOIN (SELECT *, score AS weight FROM ground_mentions) g USING ({mention_key}, db, id, entry_name, weight)"""
    )
    assert (
        len(conn.table("checked"))
        == len(scored_matches)
        == len(conn.table("ground_mentions"))
    )
    violations = conn.sql(
        f"""FROM checked
            QUALIFY match_rank != row_number() OVER (PARTITION BY {mention_key} ORDER BY score DESC, weight_rank)
                OR (score BETWEEN 0 AND 1) IS NOT TRUE
                OR exact_spelling != ((mention_text, db, id, entry_name, weight) IN (FROM lexicon))"""
    )
    assert violations.fetchall() == []

    statuses_by_term = defaultdict(set)
    for surface, *entry, status in conn.table("lexicon_status").fetchall():
        statuses_by_term[normalize_key(surface), *entry].add(status)
    for *term, status in conn.sql(
        "SELECT DISTINCT surface_key, db, id, status FROM checked"
    ).fetchall():
        assert status == next(
            (
                name
                for name in ("name", "synonym", "former_name")
                if name in statuses_by_term[*term]
            ),
            None,
        )

    predictions = conn.sql(
        """SELECT (application_id, surface_key), [arg_min((db, id), start_pos) FILTER (match_rank = 1),
                                                  arg_min((db, id), start_pos) FILTER (weight_rank = 1)]
           FROM checked WHERE record_no = 1 AND field = 'abstract' GROUP BY application_id, surface_key"""
    )
    predictions = dict(predictions.fetchall())
    labels = conn.sql(
        "SELECT application_id, surface, (db, id) FROM sense_labels"
    ).fetchall()
    eval_pairs = [
        (predictions.get((app_id, normalize_key(surface))), label)
        for app_id, surface, label in labels
    ]
    correct_by_score, correct_by_weight = (
        [pred[n] == label for pred, label in eval_pairs if pred] for n in (0, 1)
    )
    report_df = read_published(
        spark,
        f"{tmp_path}/report",
        "accuracy",
        "n_judged LONG, by_score DOUBLE, by_weight DOUBLE",
    )
    assert_rows(
        report_df,
        [(len(correct_by_score), mean(correct_by_score), mean(correct_by_weight))],
    )
    assert mean(correct_by_score) >= mean(correct_by_weight) + 0.3


def test_suggestions_outperform_popularity_baseline_on_held_out_entities(
    spark, small_dir
):
    observed = defaultdict(list)
    held_out = {}
    suggested = defaultdict(list)
    for app_id, entity in collect_sorted_rows(
        run_reference_sql(small_dir, "application_entities")
    ):
        observed[app_id].append(entity)
    for app_id, app_entities in observed.items():
        if len(app_entities) >= 5:
            held_out[app_id] = app_entities.pop(app_id % len(app_entities))
    for app_id, rank, entity, is_hit in collect_sorted_rows(
        learning.suggest_project_entities(spark, small_dir)
    ):
        assert entity not in observed[app_id] + suggested[app_id] and is_hit == (
            entity == held_out[app_id]
        )
        suggested[app_id].append(entity)
        assert rank == len(suggested[app_id])
    assert {
        app_id: len(entities) for app_id, entities in suggested.items()
    } == dict.fromkeys(held_out, 10)

    most_popular = [
        entity
        for entity, _ in Counter(
            entity for app_entities in observed.values() for entity in app_entities
        ).most_common(200)
    ]
    baseline_hits = sum(
        entity
        in [
            candidate for candidate in most_popular if candidate not in observed[app_id]
        ][:10]
        for app_id, entity in held_out.items()
    )
    assert (
        sum(entity in suggested[app_id] for app_id, entity in held_out.items())
        >= 1.2 * baseline_hits
    )


def test_topics_align_with_institutes_and_generalize_to_new_documents(
    spark, sample_dir, tmp_path
):
    assignments = collect_sorted_rows(
        learning.cluster_project_topics(spark, sample_dir, str(tmp_path))
    )
    assert len(assignments) == run_reference_sql(sample_dir, "project_nodes").num_rows
    topic_labels = {(topic, words) for *_, topic, words in assignments}
    stopwords = {
        word for (word,) in connect_duckdb(sample_dir).table("stopwords").fetchall()
    }
    assert len(topic_labels) == len(dict(topic_labels)) and set(
        dict(topic_labels)
    ) <= set(range(20))
    assert all(len(set(words.split()) - stopwords) == 5 for _, words in topic_labels)
    assert max(Counter(row[2] for row in assignments).values()) <= len(assignments) / 2

    labeled = [
        (topic, institute) for _, institute, topic, _ in assignments if institute
    ]
    majority_counts = {
        topic: n for (topic, _), n in reversed(Counter(labeled).most_common())
    }
    assert sum(majority_counts.values()) >= max(
        Counter(institute for _, institute in labeled).values()
    ) + 0.15 * len(labeled)

    new_documents_df = table(
        spark,
        "expected, words",
        [(topic, words.split()) for topic, words in topic_labels],
    )
    predictions = collect_sorted_rows(
        topics.assign_topics(new_documents_df, str(tmp_path)), "expected", "topic"
    )
    assert mean(expected == topic for expected, topic in predictions) >= 0.7


def test_topic_model_separates_themes_by_low_frequency_words(spark, tmp_path):
    rng = random.Random(1)
    common_words = [f"common{n}" for n in range(4500)]
    rows = [
        (n % 2, common_words + [f"theme{n % 2}x{k}" for k in rng.sample(range(40), 20)])
        for n in range(200)
    ]
    documents_df = store(table(spark, "theme, words", rows))
    topics.train_topic_model(
        documents_df, table(spark, "word", [("the",)]), str(tmp_path), n_topics=6
    )
    assignments = set(
        collect_sorted_rows(topics.assign_topics(documents_df, str(tmp_path)))
    )
    assert len({topic for _, topic, _ in assignments}) == len(assignments)
    assert all(words.startswith(f"theme{theme}") for theme, _, words in assignments)


def test_patent_prediction_uses_first_application_abstracts(spark, tmp_path):
    cores = [(n, f"R01KA{n:08d}", n % 3 == 0) for n in range(300)]
    projects = [
        dict(row_no=n, file_year=2020, application_id=n, core_project_num=core)
        for n, core, _ in cores
    ]
    abstracts = [(n, 2020, n, "a field study") for n, *_ in cores]
    abstracts += [
        (1000 + n, 2020, n, "a prototype device")
        for n, _, has_patent in cores
        if has_patent
    ]
    patents = [
        (n, 1, "1", "Title", core, None) for n, core, has_patent in cores if has_patent
    ]
    data_dir = odd_tables.write_folder(
        tmp_path, projects=projects, abstracts=abstracts, patents=patents
    )
    assert (
        area_under_curve(
            [
                row[1:]
                for row in collect_sorted_rows(
                    learning.predict_patent_outcome(spark, data_dir)
                )
            ]
        )
        == 1
    )


def test_tiled_suggestions_cover_all_unlinked_entities(spark):
    entity_ids = [f"v:{n}" for n in range(9)]
    rows = [
        (app_id, sorted(random.Random(app_id).sample(entity_ids, 4)))
        for app_id in range(30)
    ]
    entity_sets_df = store(table(spark, "application_id, entities", rows))
    result_df = suggestions.suggest_entities(
        entity_sets_df, entity_sets_df, dimensions=4, passes=2, tile=(8, 2)
    )
    assert_rows(
        result_df.drop("rank"),
        [
            (app_id, entity)
            for app_id, linked in rows
            for entity in entity_ids
            if entity not in linked
        ],
    )


@pytest.mark.parametrize(
    ("job", "answers"),
    [
        (learning.predict_institute, ["administering_ic"]),
        (learning.predict_spending_categories, ["actual"]),
        (learning.predict_patent_outcome, ["has_patent"]),
        (learning.disambiguate_mentions, ["db", "id"]),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, job, answers
):
    tables = odd_tables.make_edge_case_tables()
    core_by_app_id = dict(
        collect_sorted_rows(
            run_reference_sql(odd_dir, "current_projects"),
            "application_id",
            "core_project_num",
        )
    )
    for row in (
        tables["projects"]
        if job is learning.predict_institute
        else tables["project_records"]
    ):
        if is_held_out(row["core_project_num"]):
            row.update(
                administering_ic=row.get("administering_ic") and "XX",
                spending_categories_desc=["Other"],
            )
    tables["patents"] = [row for row in tables["patents"] if not is_held_out(row[4])]
    tables["patents"] += [
        (1000 + n, 2000, "1", "New", core, None)
        for n, core in enumerate(odd_tables.CORE_PROJECT_NUMS[1::5])
    ]
    tables["sense_labels"] = [
        (*row[:3], "PROX", "PROX:9") if is_held_out(core_by_app_id.get(row[1])) else row
        for row in tables["sense_labels"]
    ]
    before, after = (
        job(spark, folder).toArrow()
        for folder in (odd_dir, odd_tables.write_folder(tmp_path, **tables))
    )
    assert collect_sorted_rows(before, *answers) != collect_sorted_rows(after, *answers)
    assert_rows(after.drop_columns(answers), before.drop_columns(answers))

"""Learners told apart by number, or by names and birth date.  All people here are made up for the test."""

from snapkeep.plans.learners import learner_keys, same_learners

APPLICATIONS = [
    # number, first, last, birth date, record of the learner's first application
    ("00501", "Ana", "Ruiz", "2015-03-04", 1),
    ("501.0", None, None, None, 1),
    (None, " ANA ", "ruiz", "03/04/2015", 1),
    ("777", "Ana", "Ruiz", "2015-03-04", 1),
    ("0777", "Other", "Name", "2010-01-01", 1),
    ("501x", "Ana", "Ruíz", "2015-03-04", 6),
    (None, "Bo", "Li", "2015-02-30", 7),
    (None, "Bo", "Li", "2015-02-30", 8),
    (None, " ", "Li", "2015-02-03", 9),
    (None, "", "Li", "2015-02-03", 10),
    ("0", "A", "BC", "2015-02-03", 11),
    ("000", "AB", "C", "2015-02-03", 11),
    ("12", "A", "BC", "2015-02-03", 11),
    ("13", "AB", "D", "2015-02-03", 14),
    ("5.00", None, None, None, 15),
    ("5\n", None, None, None, 16),
    (None, None, None, None, 17),
]


def test_learners_are_matched_by_any_chain_of_shared_values(spark):
    rows = [(1, 1, k, *cells[:4]) for k, cells in enumerate(APPLICATIONS, 1)]
    rows = spark.createDataFrame(rows, "feed_id long, file_id long, record_no long, number string, first string, last string, born string")
    number_key, person_key = learner_keys(rows.number, rows["first"], rows["last"], rows.born)
    keyed = rows.select("feed_id", "file_id", "record_no", number_key.alias("number_key"), person_key.alias("person_key"))
    found = {r.record_no: r.first_record_no for r in same_learners(keyed).collect()}
    assert found == {k: cells[4] for k, cells in enumerate(APPLICATIONS, 1)}


def test_no_applications(spark):
    empty = spark.createDataFrame([], "feed_id long, file_id long, record_no long, number_key string, person_key string")
    assert same_learners(empty).collect() == []

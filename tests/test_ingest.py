"""Raw-file jobs: SQL checks on the sample data and hand-made odd lines."""

import pytest

from playstar.plans import ingest
from playstar.plans import ingest_sql as q
from playstar.schemas import STAGING_LOGS
from playstar.sources.json_ingest import parse_lines
from tests.sql_compare import assert_same

CASES = [
    (ingest.list_source_files, q.LIST_SOURCE_FILES_SQL),
    (ingest.stage_event_logs, q.STAGE_EVENT_LOGS_SQL),
    (ingest.stage_song_catalog, q.STAGE_SONG_CATALOG_SQL),
    (ingest.find_bad_log_lines, q.FIND_BAD_LOG_LINES_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_bad_lines_match_sql_where_they_exist(spark, data_dir):
    sf = f"{data_dir}/sf0.1"
    assert_same(ingest.find_bad_log_lines(spark, sf), sf, q.FIND_BAD_LOG_LINES_SQL)


def test_strict_staging_fails_on_a_bad_line(spark, data_dir):
    with pytest.raises(Exception, match="rejected"):
        ingest.stage_event_logs(spark, f"{data_dir}/sf0.1", strict=True)


def test_odd_lines_convert_by_exact_key(spark):
    # Made-up log lines covering quoted numbers, key case, blanks and bad input.
    lines = spark.createDataFrame([
        ("p", 1, '{"userId":"0042","sessionId":"7","ts":5,"status":200,"level":"  ",'
                 '"length":"1.5"}'),
        ("p", 2, '{"userid":"1","sessionId":7,"ts":5}'),
        ("p", 3, '{"userId":"abc","sessionId":7,"ts":5}'),
        ("p", 4, '{"userId":1,"sessionId":7,"ts":'),
        ("p", 5, '[1,2]'),
        ("p", 6, '{"userId":1,"sessionId":{"a":1},"ts":5}'),
        ("p", 7, '{"userId":1,"sessionId":7,"ts":5,"level":"premium","extra":{"x":[1]}}'),
        ("p", 8, ''),
        ("p", 9, '{"userId":1,"sessionId":7,"ts":5}{"userId":2}'),
        ("p", 10, '{"userId":1,"sessionId":7,"ts":5} garbage'),
        ("p", 11, '{"userId":1,"sessionId":7,"ts":5}] [{"a":1}'),
        ("p", 12, '{"userId":1,"sessionId":7,"ts":5},{"userId":2}'),
        ("p", 13, '{"userId":1.9,"sessionId":7,"ts":5}'),
        ("p", 14, '{"userId":true,"sessionId":7,"ts":5}'),
        ("p", 15, '{"userId":1,"sessionId":7,"ts":5,"song":{"a":1}}'),
        ("p", 16, '{"userId":1,"sessionId":7,"ts":5,"song":[1]}'),
        ("p", 17, '{"userId":1,"sessionId":7,"ts":1.541E12,"song":"[live]"}'),
    ], "path string, line_no int, body string")
    rows = {r.line_no: r for r in parse_lines(lines, STAGING_LOGS.schema).collect()}
    assert 8 not in rows
    assert (rows[1].userId, rows[1].sessionId, rows[1].status, rows[1].level, rows[1].length) \
        == (42, 7, "200", None, 1.5)
    assert rows[1]._reason is None
    assert rows[2].userId is None and rows[2]._reason is None
    assert rows[3]._reason == "bad_value"
    assert rows[4]._reason == "malformed" and rows[5]._reason == "malformed"
    assert rows[6]._reason == "bad_value"
    assert rows[7]._reason is None and rows[7].level == "premium"
    assert rows[17]._reason is None and (rows[17].ts, rows[17].song) == (1541000000000, "[live]")
    bad = {r.line_no: r.reason for r in ingest.bad_log_lines(
        parse_lines(lines, STAGING_LOGS.schema)).collect()}
    assert bad == {3: "bad_value", 4: "malformed", 5: "malformed", 6: "bad_value", 7: "too_long",
                   **dict.fromkeys(range(9, 13), "malformed"), **dict.fromkeys(range(13, 17), "bad_value")}
    plan = parse_lines(lines, STAGING_LOGS.schema).where("_reason IS NULL")._jdf.queryExecution()
    assert plan.optimizedPlan().toString().count("parse_json") <= 1

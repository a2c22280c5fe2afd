"""End-to-end CLI tests, from CSV input to query results, using synthetic logs and keys."""

import pytest

from tests.brute_force.terms import minute_to_seconds
from tests.compare import assert_same_rows, collect_rows
from tests.odd_rows import log_line
from veilspan.cli import main
from veilspan.plans.catalog import PLANS
from veilspan.sources import schemas
from veilspan.sources.stores import ParquetStore, SealedStore


@pytest.fixture
def veilspan(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temp directory and returns stdout."""

    def run(command):
        main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    return run


def test_end_to_end_from_log_files_to_query_results(spark, veilspan, tmp_path):
    (tmp_path / "logs").mkdir()
    publish_cmd = "publish --source @logs --target @topic --reports @reports --checkpoint @sent --once"
    evening_line = log_line("cy", "Thu Oct 15 20:00:00 UTC 2015")
    files = {
        "b.csv": [log_line("ann"), "cut,line", log_line("bo")],
        "a.csv": [evening_line],
    }
    for name, lines in files.items():
        (tmp_path / "logs" / name).write_text("\n".join(["header", *lines]))
        veilspan(publish_cmd)

    veilspan("new-keys @keys.json")
    assert (tmp_path / "keys.json").stat().st_mode & 0o077 == 0
    key_args = "--keys @keys.json --token-map keyed"
    output = veilspan(
        f"--days 2 encrypt --source @topic --target @store {key_args} --reports @reports"
        " --checkpoint @stored --once --show"
    )
    assert "batch 0" in output and "odd-hall" not in output + veilspan(
        "preview --store @store"
    )
    assert "|3        |cy " in veilspan("preview --store @store --keys @keys.json")

    query_args = f"--store @store {key_args} --reports @reports --between 2015-10-15T01:05 2015-10-15T02:00"
    veilspan(f"--days 2 ask people {query_args} --out @people")
    people_df = spark.read.parquet(str(tmp_path / "people")).select(
        "access_point", "people"
    )
    assert_same_rows(collect_rows(people_df), [("odd-hall", 2)])
    assert "true" in veilspan(f"--days 2 ask presence {query_args} --mac-address ann")

    veilspan(
        "--days 2 migrate --store @store --target @sealed --keys @keys.json --reports @moved"
    )
    sealed_query_args = query_args.replace("@store", "@sealed").replace(
        "--token-map keyed", "--sealed"
    )
    assert "|odd-hall    |2 " in veilspan(f"--days 2 ask people {sealed_query_args}")

    expire_cmd = (
        f"expire --store @store {key_args} --reports @reports --before 2015-10-15T12:00"
    )
    expire_output = veilspan(f"--days 2 {expire_cmd}")
    assert "safe to delete" in expire_output
    assert "ann " not in veilspan("preview --store @store --keys @keys.json")


def test_replay_and_maintenance_commands(spark, frame, veilspan, tmp_path):
    def read_ids(store_cls, name):
        return sorted(
            row.record_id
            for row in collect_rows(store_cls(spark, tmp_path / name).read())
        )

    (tmp_path / "log.csv").write_text(
        "\n".join(["header", log_line("ann"), log_line("bo")])
    )
    (tmp_path / "map.txt").write_text(
        "".join(f"token-{line}\n" for line in range(1, 8191))
    )
    frame([(1, "ann", 0)], schemas.OPT_OUT_SCHEMA).write.parquet(
        str(tmp_path / "requests")
    )
    veilspan("new-keys @keys.json")
    common_args = "--keys @keys.json --reports @reports"

    replay_args = (
        "--reports @reports --load-id trace --first-id 11 --copies 2 --days-apart 1"
    )
    assert "id: 15" in veilspan(
        f"publish --source @log.csv --target @topic {replay_args}"
    )
    stream_args = f"--source @topic {common_args} --once"
    veilspan(f"--days 2 seal {stream_args} --target @sealed --checkpoint @sealing")
    veilspan(
        f"--days 2 encrypt {stream_args} --target @store --checkpoint @stored --token-map @map.txt"
    )
    assert (
        read_ids(SealedStore, "sealed")
        == read_ids(ParquetStore, "store")
        == [11, 12, 13, 14]
    )
    assert "token-2076,1" in veilspan("preview --store @store --rows 1")

    veilspan(
        f"--days 2 erase --store @sealed --sealed {common_args} --requests @requests"
    )
    assert read_ids(SealedStore, "sealed") == [12, 14]
    veilspan(
        f"--days 2 expire --store @sealed --sealed {common_args} --before 2015-10-16T00:00"
    )
    veilspan("compact --store @sealed --sealed")
    assert read_ids(SealedStore, "sealed") == [14]

    veilspan("copy --store @store --target @copy --load-id first")
    veilspan(f"--days 2 erase --store @copy {common_args} --requests @requests")
    veilspan(f"--days 2 repair --store @copy {common_args} --token-map @map.txt")
    assert veilspan("compact --store @copy").count("safe to delete") == 3
    veilspan(f"--days 2 rotate-key --store @copy --target @rotated {common_args}")
    assert read_ids(ParquetStore, "rotated") == [12, 14]
    with pytest.raises(SystemExit, match="2"):
        veilspan(f"--days 3 repair --store @copy {common_args} --token-map keyed")


def test_reload_indexing_and_store_side_queries(spark, frame, veilspan, tmp_path):
    def read_ids(name):
        return sorted(
            row.record_id for row in spark.read.parquet(f"{tmp_path}/{name}").collect()
        )

    (tmp_path / "log.csv").write_text(
        "\n".join(["header", log_line("ann"), log_line("bo")])
    )
    frame([(1, "ann", 0)], schemas.OPT_OUT_SCHEMA).write.parquet(
        str(tmp_path / "requests")
    )
    noon_query_df = frame(
        [(1, minute_to_seconds(720), minute_to_seconds(720), None)],
        schemas.RANGE_QUERY_SCHEMA,
    )
    noon_query_df.write.parquet(str(tmp_path / "questions"))
    veilspan("new-keys @keys.json")
    store_args = "--store @store --keys @keys.json --token-map keyed --reports @reports"

    veilspan(f"--days 2 load {store_args} --source @log.csv --load-id old --first-id 7")
    reload_output = veilspan(
        f"--days 2 load {store_args} --source @log.csv --load-id new --empty-first"
    )
    assert "safe to delete" in reload_output and read_ids("store") == [1, 2]

    publish_cmd = (
        "publish --source @log.csv --target @topic --reports @reports --load-id legacy"
    )
    veilspan(f"{publish_cmd} --first-id 3 --legacy-durations")
    veilspan(
        f"--days 2 upkeep {store_args} --index @index --messages @topic --requests @requests"
        " --opt-outs @opt-outs --before 2015-10-15T00:00 --load-id nightly"
    )
    assert read_ids("store") == [2, 4]

    # Only legacy duration parsing extends a nighttime session until noon.
    veilspan(
        f"--days 2 ask records {store_args} --index @index --questions @questions --out @found"
    )
    veilspan(f"--days 2 send {store_args} --range @questions --target @sent")
    veilspan("match --store @store --index @index --questions @sent --out @matched")
    assert read_ids("found") == read_ids("matched") == [4]

    stream_args = store_args.replace(
        "--store", "--source @topic --checkpoint @followed --once --target"
    )
    veilspan(f"--days 2 encrypt {stream_args} --index @index")
    assert set(read_ids("index")) == {2, 3, 4}
    erase_cmd = f"erase {store_args.replace('--token-map keyed', '--requests @requests')} --index @index"
    assert "index/_retired-" in veilspan(f"--days 2 {erase_cmd}")
    assert set(read_ids("index")) == {2, 4}


def test_plans_can_be_listed_and_run(veilspan, sample_dir):
    assert [line.split()[0] for line in veilspan("plans").splitlines()] == list(PLANS)
    output = veilspan(
        f"run preview_decrypted --data {sample_dir} --sample-keys --set n=1"
    )
    assert output.count("|2015-") == 1


@pytest.mark.parametrize(
    "command",
    [
        "publish --source @logs --reports @reports --load-id first",
        "run people_count --data @tables",
        "run people_count --data @tables --sample-keys --set speed=9",
        "compact --store @store --sealed --index @index",
        "encrypt --source @topic --target jdbc:mysql://host/database#table --keys @keys.json"
        " --token-map keyed --reports @reports --checkpoint @stored --index @index",
        "preview --store jdbc:mysql://host/database",
        "rotate-key --store @store --target @store --keys @keys.json --reports @reports",
    ],
)
def test_invalid_arguments_exit_with_usage_error(veilspan, command):
    with pytest.raises(SystemExit, match="2"):
        veilspan(command)


def test_key_file_is_never_overwritten(veilspan):
    veilspan("new-keys @keys.json")
    with pytest.raises(FileExistsError):
        veilspan("new-keys @keys.json")

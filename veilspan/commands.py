"""Handlers for the CLI commands."""

from __future__ import annotations

import inspect
import json
import os
from argparse import Namespace
from datetime import UTC, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from veilspan.domain import TimeDomain
from veilspan.jobs import answering, asking, maintenance, producer
from veilspan.jobs.encryptor import Encryptor
from veilspan.jobs.sealing import Sealer
from veilspan.jobs.upkeep import StoreMaintainer
from veilspan.keys import SAMPLE_KEYS, Keyring, generate_key_file_text
from veilspan.operators import contacts, presence, sealed, search, store_side
from veilspan.operators.encryption import EncryptionScheme
from veilspan.operators.frames import spread
from veilspan.operators.questions import unusable_questions
from veilspan.operators.token_map import TokenMap
from veilspan.plans.catalog import PLANS
from veilspan.plans.workspace import Settings
from veilspan.session import get_or_create_session
from veilspan.sources import schemas, text_files
from veilspan.sources.reports import ReportTables
from veilspan.sources.stores import (
    ParquetStore,
    JdbcStore,
    SealedStore,
    Store,
    bind_domain_fingerprint,
    check_domain,
)
from veilspan.sources.tables import ParquetTable, write_table
from veilspan.sources.token_index import TokenIndex
from veilspan.sources.topics import ParquetTopic, KafkaTopic, Topic
from veilspan.streaming import ingest
from veilspan.streaming.runner import MicroBatch, StreamConfig

# Maps each query type to its input schema and the operator that executes it.
QUERY_TYPES = {
    "records": (schemas.RANGE_QUERY_SCHEMA, search.search_ranges),
    "sessions": (schemas.RANGE_QUERY_SCHEMA, search.search_exactly),
    "people": (schemas.RANGE_QUERY_SCHEMA, search.count_people),
    "presence": (schemas.PRESENCE_QUERY_SCHEMA, presence.check_presence),
    "whereabouts": (schemas.PRESENCE_QUERY_SCHEMA, presence.detail_presence),
    "contacts": (schemas.PRESENCE_QUERY_SCHEMA, contacts.count_contacts),
}
SEALED_QUERY_TYPES = ("people", "presence")


class UsageError(Exception):
    """Raised when a command's options are invalid or incompatible."""


class Context:
    """Provides the resources specified by a command's options. Spark is started lazily."""

    def __init__(self, args: Namespace) -> None:
        if vars(args).get("sealed") and vars(args).get("index"):
            raise UsageError("a sealed store has no token index")
        self.args = args
        self.domain = TimeDomain(args.first_day, args.days, args.chunk_minutes)
        self.connection = (
            json.loads(Path(args.connection).read_text()) if args.connection else {}
        )

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session for this run."""
        return get_or_create_session()

    @cached_property
    def keys(self) -> Keyring:
        """The keyring loaded from the ``--keys`` file."""
        return Keyring.from_json(Path(self.args.keys).read_text())

    @cached_property
    def scheme(self) -> EncryptionScheme:
        """The encryption scheme built from the store key and ``--token-map``."""
        path = self.args.token_map
        if path == "keyed":
            token_map = TokenMap.keyed(self.spark, self.keys.seal.tokens, self.domain)
        elif path.endswith(".txt"):
            token_map = TokenMap(
                text_files.read_token_file(self.spark, path), self.domain
            )
        else:
            token_map = TokenMap(
                self.table(path, schemas.TOKEN_MAP_SCHEMA), self.domain
            )
        return EncryptionScheme(self.keys.store, token_map)

    @cached_property
    def reports(self) -> ReportTables:
        """The report tables in the ``--reports`` directory."""
        return ReportTables(self.args.reports)

    @cached_property
    def store(self) -> Store:
        """The store specified by ``--store``."""
        return self.open_store(self.args.store)

    @cached_property
    def checked_store(self) -> Store:
        """The store, after validating that it was written with this time domain and key."""
        check_domain(self.store, self.domain, self.keys.store)
        return self.store

    @cached_property
    def sealed_store(self) -> SealedStore:
        """The store specified by ``--store``, opened with the sealed layout."""
        return SealedStore(self.spark, self.args.store)

    @cached_property
    def index(self) -> TokenIndex | None:
        """The token index specified by ``--index``, or None if the option is not set."""
        return TokenIndex(self.spark, self.args.index) if self.args.index else None

    @property
    def schedule(self) -> StreamConfig:
        """The checkpoint location and trigger interval for a streaming query."""
        return StreamConfig(
            self.args.checkpoint, None if self.args.once else self.args.interval
        )

    def table(self, path: str, schema: schemas.Schema) -> DataFrame:
        """Read a Parquet table with the given schema."""
        return ParquetTable(self.spark, path, schema).read()

    def open_store(self, location: str) -> Store:
        """Open a store from a directory path or ``jdbc:<url>#<table>``."""
        if not location.startswith("jdbc:"):
            return ParquetStore(self.spark, location)
        url, _, table = location.rpartition("#")
        if not url:
            raise UsageError("name the table after the URL, as jdbc:<url>#<table>")
        return JdbcStore(self.spark, url, table, self.connection.get("jdbc"))

    def open_sealer(self) -> Sealer:
        """Open a sealer that writes to the ``--target`` store."""
        store = SealedStore(self.spark, self.args.target)
        return Sealer.open(store, self.keys.seal, self.domain, self.reports)

    def open_topic(self, location: str) -> Topic:
        """Open a topic from a directory path or ``kafka://<servers>/<topic>``."""
        if not location.startswith("kafka://"):
            return ParquetTopic(self.spark, location)
        servers, _, topic_name = location.removeprefix("kafka://").partition("/")
        if not topic_name:
            raise UsageError(
                "name the topic after the servers, as kafka://<servers>/<topic>"
            )
        return KafkaTopic(self.spark, servers, topic_name, self.connection.get("kafka"))

    def deliver(self, result_df: DataFrame, path: str | None) -> None:
        """Write the result to ``path``, if given, and print its first rows."""
        (write_table(result_df, path) if path else result_df).show(
            self.args.rows, truncate=False
        )


def _print_retired_folders(*tables: Store | ParquetTable) -> None:
    """Print the obsolete directories that are safe to delete."""
    for table in tables:
        for folder in table.retired_folders():
            print(f"no longer read, and safe to delete: {folder}")


def _sync_index(context: Context) -> None:
    """Sync the token index, if any, with the store and print obsolete directories."""
    _print_retired_folders(context.store)
    if context.index:
        context.index.catch_up(context.store)
        _print_retired_folders(context.index)


def new_keys(context: Context) -> None:
    """Generate a new key file, readable only by its owner."""
    descriptor = os.open(context.args.file, os.O_WRONLY | os.O_CREAT | os.O_EXCL, 0o600)
    with os.fdopen(descriptor, "w") as file:
        file.write(generate_key_file_text())


def publish(context: Context) -> None:
    """Publish CSV logs as messages with record IDs, in batch or streaming mode."""
    args, reports = context.args, context.reports
    if args.checkpoint and args.copies != 1:
        raise UsageError("--copies needs --load-id")
    topic = context.open_topic(args.target)
    options = {"first_id": args.first_id, "legacy_durations": args.legacy_durations}
    if args.checkpoint:
        stream_df = text_files.stream_splits(context.spark, args.source)
        ingest.publish_lines(
            stream_df, topic, reports, context.schedule, **options
        ).awaitTermination()
        return
    lines_df = text_files.read_lines(context.spark, args.source)
    next_id = producer.replay_log(
        lines_df, topic, reports, args.load_id, args.copies, args.days_apart, **options
    )
    print(f"next free record id: {next_id}")


def load(context: Context) -> None:
    """Encrypt CSV logs directly into a store, in append or overwrite mode."""
    args = context.args
    encryptor = Encryptor.open(context.store, context.scheme, context.reports)
    lines_df = text_files.read_lines(context.spark, args.source)
    next_id = encryptor.load_log(
        lines_df, args.load_id, args.first_id, args.empty_first
    )
    print(f"next free record id: {next_id}")
    _sync_index(context)


def encrypt(context: Context) -> None:
    """Stream messages from a topic, encrypt them and write them to a store."""
    args = context.args
    if args.index and args.target.startswith("jdbc:"):
        raise UsageError("a stream can keep the index of a store in a folder only")

    def show_batch(batch: MicroBatch) -> None:
        print(f"batch {batch.number}")
        batch.rows.show(truncate=False)

    query = ingest.encrypt_messages(
        context.open_topic(args.source).read_stream(),
        Encryptor.open(
            context.open_store(args.target), context.scheme, context.reports
        ),
        context.schedule,
        args.deduplicate,
        show_batch if args.show else None,
        context.index,
    )
    query.awaitTermination()


def seal(context: Context) -> None:
    """Stream messages from a topic into a sealed store."""
    messages_df = context.open_topic(context.args.source).read_stream()
    ingest.seal_messages(
        messages_df, context.open_sealer(), context.schedule
    ).awaitTermination()


def migrate(context: Context) -> None:
    """Migrate records from a five-column store to a sealed store."""
    context.open_sealer().migrate(
        spread(context.checked_store.read()), context.keys.store
    )


def preview(context: Context) -> None:
    """Print the first rows of a store, decrypted if keys are given."""
    stored_df = context.store.read()
    num_rows = context.args.rows
    if context.args.keys:
        context.deliver(
            search.preview_decrypted(stored_df, context.keys.store, num_rows), None
        )
    else:
        context.deliver(store_side.take_first_rows(stored_df, num_rows), None)


def ask(context: Context) -> None:
    """Run a single query or a table of queries against an encrypted store."""
    args = context.args
    if args.sealed and args.kind not in SEALED_QUERY_TYPES:
        raise UsageError(f"a sealed store answers {' and '.join(SEALED_QUERY_TYPES)}")
    if args.index and args.kind != "records":
        raise UsageError("an index answers for the records of a five-column store")
    schema, run_queries = QUERY_TYPES[args.kind]
    queries_df = _load_queries(context, schema)
    with context.reports.adding("unusable_questions", unusable_questions(queries_df)):
        if args.sealed:
            result_df = _query_sealed_store(context, queries_df)
        else:
            stored_df = context.checked_store.read()
            if context.index:
                result_df = search.search_index(
                    context.index, queries_df, context.scheme
                )
            else:
                result_df = run_queries(spread(stored_df), queries_df, context.scheme)
        context.deliver(result_df, args.out)


def _query_sealed_store(context: Context, queries_df: DataFrame) -> DataFrame:
    store = context.sealed_store
    keys = context.keys.seal
    check_domain(store, context.domain, keys.tokens)
    if context.args.kind == "people":
        return sealed.count_people(
            store.read(), queries_df, keys, context.domain, context.reports
        )
    return sealed.check_presence(store.read(), queries_df, keys, context.domain)


def send(context: Context) -> None:
    """Write encrypted queries for store-side execution."""
    args = context.args
    query_schemas = {
        "range": schemas.RANGE_QUERY_SCHEMA,
        "presence": schemas.PRESENCE_QUERY_SCHEMA,
    }
    paths = {source: vars(args)[source] for source in query_schemas}
    sources = {
        source: context.table(path, query_schemas[source])
        for source, path in paths.items()
        if path
    }
    if not sources:
        raise UsageError("give --range or --presence questions")
    check_domain(context.store, context.domain, context.keys.store)
    target = answering.EncryptedQueries(context.spark, args.target)
    asking.send_questions(sources, context.scheme, target, context.reports)


def match(context: Context) -> None:
    """Find the rows that match encrypted queries on the store side. Requires no secrets."""
    queries = answering.EncryptedQueries(context.spark, context.args.questions)
    matches_df = answering.execute_queries(context.store.read(), queries, context.index)
    context.deliver(matches_df, context.args.out)


def _load_queries(context: Context, schema: schemas.Schema) -> DataFrame:
    """Read the ``--questions`` table, or build a single query from the other options."""
    args = context.args
    if args.questions:
        return context.table(args.questions, schema)
    if ("mac_address" in schema) != (args.mac_address is not None):
        raise UsageError(
            "--mac-address goes with presence, whereabouts and contacts, and no other"
        )
    start, end = (
        time if time.tzinfo else time.replace(tzinfo=UTC) for time in args.between
    )
    values = {**vars(args), "query_id": 1, "range_start": start, "range_end": end}
    columns = ", ".join(
        f"CAST(:{name} AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return context.spark.sql(
        f"SELECT {columns}", {name: values[name] for name in schema}
    )


def erase(context: Context) -> None:
    """Delete the sessions of devices that opted out."""
    opt_outs_df = context.table(context.args.requests, schemas.OPT_OUT_SCHEMA)
    keys, reports = context.keys, context.reports
    if context.args.sealed:
        store = context.sealed_store
        maintenance.erase_sealed_devices(
            store, opt_outs_df, keys.seal, context.domain, reports
        )
    else:
        maintenance.erase_devices(
            context.checked_store, opt_outs_df, keys.store, reports
        )
    _sync_index(context)


def expire(context: Context) -> None:
    """Delete sessions that ended before the retention cutoff."""
    cutoff = context.args.before
    reports = context.reports
    if context.args.sealed:
        store = context.sealed_store
        keys = context.keys.seal
        maintenance.expire_sealed_records(store, cutoff, keys, context.domain, reports)
    else:
        maintenance.expire_records(
            context.checked_store, context.scheme.token_map, cutoff, reports
        )
    _sync_index(context)


def repair(context: Context) -> None:
    """Rebuild corrupt token lists from the encrypted stays."""
    maintenance.repair_time_index(context.store, context.scheme, context.reports)
    _sync_index(context)


def index(context: Context) -> None:
    """Rebuild the token index from the store's current contents. Requires no secrets."""
    context.index.rebuild_from(context.store)
    _print_retired_folders(context.index)


def upkeep(context: Context) -> None:
    """Load new messages, delete opted-out and expired rows, and update the token index."""
    args = context.args
    encryptor = Encryptor.open(context.store, context.scheme, context.reports)
    messages_df = context.table(args.messages, schemas.MESSAGE_SCHEMA)
    opt_outs_df = context.table(args.requests, schemas.OPT_OUT_SCHEMA)
    job = StoreMaintainer(encryptor, context.index, args.opt_outs)
    job.run(spread(messages_df), opt_outs_df, args.before, args.load_id)
    _print_retired_folders(context.store, context.index)


def compact(context: Context) -> None:
    """Compact the small loads written by a stream into a single load."""
    maintenance.compact(context.sealed_store if context.args.sealed else context.store)
    _sync_index(context)


def copy(context: Context) -> None:
    """Append the rows of one store to another, for example from JDBC to Parquet."""
    target = context.open_store(context.args.target)
    if fingerprint := context.store.stamp():
        bind_domain_fingerprint(target, fingerprint)
    target.append(context.store.read(), context.args.load_id)


def rotate_key(context: Context) -> None:
    """Re-encrypt a store's rows into another store using the key file's next key."""
    args = context.args
    if args.target.rstrip("/") == args.store.rstrip("/"):
        raise UsageError("rotate into a new store, so that no store mixes keys")
    keys = context.keys
    target = context.open_store(args.target)
    stored_df = spread(context.checked_store.read())
    domain = context.domain
    maintenance.rotate_key(
        stored_df, target, keys.store, keys.next_store, domain, context.reports
    )


def list_plans(context: Context) -> None:
    """List the plans that can be run on a directory of tables."""
    for name, plan in PLANS.items():
        print(f"{name:30}{plan.__doc__.splitlines()[0].replace('``', '')}")


def run_plan(context: Context) -> None:
    """Run a plan on a directory of tables."""
    args = context.args
    plan = PLANS[args.plan]
    tunable_params = list(inspect.signature(plan).parameters.values())[3:]
    defaults = {parameter.name: parameter.default for parameter in tunable_params}
    options = {}
    for name, _, raw_value in (option.partition("=") for option in args.options):
        if name not in defaults:
            raise UsageError(
                f"{args.plan} has no setting {name}; it has {list(defaults)}"
            )
        parse = (
            datetime.fromisoformat
            if isinstance(defaults[name], datetime)
            else json.loads
        )
        options[name] = parse(raw_value)
    settings = Settings(
        SAMPLE_KEYS if args.sample_keys else context.keys, context.domain, args.out
    )
    result_df = plan(context.spark, args.data, settings, **options)
    context.deliver(result_df, args.out and f"{args.out}/result")

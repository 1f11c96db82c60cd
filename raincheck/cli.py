"""Command-line interface. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from raincheck.errors import RaincheckError
from raincheck.functions.weather import TEMPERATURE_BANDS, Bands
from raincheck.jobs.catalog import JOBS
from raincheck.plans.schema import (
    DIM_DATE,
    DIM_RESTAURANT,
    DIM_USER,
    FACT_REVIEWS,
    TABLES,
    TableSpec,
)
from raincheck.plans.selection import DEFAULT_SELECTION, Selection
from raincheck.plans.star import Star
from raincheck.plans.weather import clean_weather
from raincheck.quality.constraints import find_constraint_violations
from raincheck.quality.deliveries import selection_for_export
from raincheck.reports.bands import (
    equal_frequency_boundaries,
    rating_by_band_boundaries,
)
from raincheck.reports.ratings import weather_reports
from raincheck.session import build_session
from raincheck.sources.inputs import ExportFiles
from raincheck.sources.jsonl import (
    BUSINESS_FIELDS,
    REVIEW_FIELDS,
    read_delivery,
    read_export,
)
from raincheck.sources.weather_csv import (
    PRECIPITATION_COLUMNS,
    TEMPERATURE_COLUMNS,
    read_series,
)
from raincheck.streaming.ingest import ReviewLandingSink
from raincheck.streaming.runner import StreamSettings, read_text_stream
from raincheck.warehouse import layouts, refresh, scoring, updates
from raincheck.warehouse.database import Database
from raincheck.warehouse.load import WarehouseLoader
from raincheck.warehouse.store import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if it was rejected or an input is invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("raincheck").setLevel(logging.INFO)
    try:
        result_df = args.command(args)
        if result_df is not None and args.save:
            result_df.write.parquet(args.save)
        elif result_df is not None:
            result_df.show(args.show, truncate=False)
    except (RaincheckError, PySparkException) as error:
        print(f"error: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


def _reset(args: Namespace) -> None:
    """Drop the four warehouse tables and recreate them empty."""
    _open_warehouse(args).reset()


def _load(args: Namespace) -> None:
    """Load the warehouse from CSV and JSON Lines files, or resume an interrupted load."""
    warehouse = _open_warehouse(args)
    files = ExportFiles(
        args.temperature,
        args.precipitation,
        args.businesses,
        args.reviews,
        args.numbered,
    )
    inputs = files.read(warehouse.spark, _build_selection(args))
    loader = WarehouseLoader(
        warehouse,
        inputs,
        selection_for_export(inputs.businesses, _build_selection(args)),
        args.load_id,
    )
    if args.strict:
        loader.run_strict()
    else:
        loader.run()


def _report(args: Namespace) -> DataFrame:
    """Report ratings by rain, by temperature band, and by weekend and rain."""
    bands = Bands.between(args.limits) if args.limits else TEMPERATURE_BANDS
    return weather_reports(_read_star_schema(args, DIM_DATE, FACT_REVIEWS), bands)


def _bands(args: Namespace) -> DataFrame:
    """Report ratings by temperature band, using explicit or equal-frequency boundaries."""
    star = _read_star_schema(args, DIM_DATE, FACT_REVIEWS)
    return rating_by_band_boundaries(
        star, args.limits or equal_frequency_boundaries(star, args.count)
    )


def _sql(args: Namespace) -> DataFrame:
    """Run SQL against dim_date, dim_restaurant, dim_user and fact_reviews."""
    return _read_star_schema(args, *TABLES).sql(args.text)


def _check(args: Namespace) -> None:
    """Check the stored tables' not-null, unique and foreign-key constraints."""
    violations = find_constraint_violations(_open_warehouse(args).star())
    if violations:
        raise RaincheckError("; ".join(violations))
    print("all constraints hold")


def _append_reviews(args: Namespace) -> None:
    """Append an incremental batch of reviews from JSON Lines files."""
    warehouse = _open_warehouse(args)
    count = updates.append_reviews(
        warehouse, read_delivery(warehouse.spark, args.files, REVIEW_FIELDS)
    )
    print(f"appended {count} reviews")


def _upsert_restaurants(args: Namespace) -> DataFrame:
    """Upsert restaurants from an incremental batch of business JSON Lines and list the changes."""
    warehouse = _open_warehouse(args)
    batch_df = read_delivery(warehouse.spark, args.files, BUSINESS_FIELDS)
    return updates.upsert_restaurants(
        warehouse, batch_df, _build_selection(args)
    ).select("change", *DIM_RESTAURANT.columns)


def _restate_weather(args: Namespace) -> DataFrame:
    """Replace the stored weather with a full corrected series and list the dates that changed."""
    warehouse = _open_warehouse(args)
    return updates.restate_weather(
        warehouse, _read_weather(args.temperature, args.precipitation, latest=True)
    )


def _extend_dates(args: Namespace) -> None:
    """Extend the date dimension from a new weather batch and append pending reviews for the new dates."""
    count = refresh.extend_date_dimension(
        _open_warehouse(args), _read_weather(args.temperature, args.precipitation)
    )
    print(f"appended {count} reviews")


def _refresh(args: Namespace) -> DataFrame:
    """Apply incremental business, weather and review batches and list the rows added to each table."""
    warehouse = _open_warehouse(args)
    deliveries = refresh.Deliveries(
        read_delivery(warehouse.spark, args.later_businesses, BUSINESS_FIELDS),
        read_delivery(warehouse.spark, args.later_reviews, REVIEW_FIELDS),
        _read_weather(args.later_temperature, args.later_precipitation),
    )
    reviews_df = read_export(
        warehouse.spark, args.reviews, REVIEW_FIELDS, args.numbered
    )
    weather_df = _read_weather(
        args.temperature, args.precipitation, numbered=args.numbered
    )
    return refresh.apply_deliveries(
        warehouse, reviews_df, weather_df, deliveries, _build_selection(args)
    )


def _score(args: Namespace) -> DataFrame:
    """Use a saved low-rating model to score the facts it was not trained on."""
    return scoring.score_unseen_facts(_open_warehouse(args), args.model)


def _sort(args: Namespace) -> None:
    """Write sorted copies of the fact table for fast lookups."""
    layouts.write_layouts(_open_warehouse(args))


def _lookup(args: Namespace) -> DataFrame:
    """Look up reviews by date range, restaurant or user."""
    if args.days:
        return layouts.read_reviews_between(_open_warehouse(args), *args.days)
    if args.business_id is not None:
        return layouts.read_reviews_by_key(
            _open_warehouse(args), DIM_RESTAURANT, args.business_id
        )
    return layouts.read_reviews_by_key(_open_warehouse(args), DIM_USER, args.user_id)


def _export(args: Namespace) -> None:
    """Append the four warehouse tables to a SQL database."""
    warehouse = _open_warehouse(args)
    Database(warehouse.spark, args.uri, connections=args.connections).append(
        warehouse.star()
    )


def _compact(args: Namespace) -> None:
    """Compact the files that repeated appends have accumulated in each warehouse table."""
    warehouse = _open_warehouse(args)
    for table in TABLES:
        warehouse[table].compact()


def _retired(args: Namespace) -> None:
    """List obsolete data folders of the warehouse tables and of a load's pending facts."""
    warehouse = _open_warehouse(args)
    for table in (*(warehouse[spec] for spec in TABLES), warehouse.pending_facts()):
        for folder in table.retired():
            print(folder)


def _land(args: Namespace) -> None:
    """Stream review JSON Lines files from an inbox folder into landing and quarantine tables."""
    spark = build_session()
    sink = ReviewLandingSink(spark, args.output)
    sink.start(
        read_text_stream(spark, args.inbox), StreamSettings(args.interval)
    ).awaitTermination()


def _jobs(args: Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in JOBS.items():
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: Namespace) -> DataFrame:
    """Run one job over a folder of Parquet input tables."""
    job = JOBS[args.job]
    _, _, *parameters = inspect.signature(job).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    common_kwargs = {"output": args.output, "selection": _build_selection(args)}
    job_kwargs = {
        name: value for name, value in common_kwargs.items() if name in defaults
    }
    settable_params = [name for name in defaults if name not in common_kwargs]
    for name, raw_value in args.set:
        if name not in settable_params:
            raise RaincheckError(
                f"{args.job} has no parameter {name}; it has {', '.join(settable_params) or 'none'}"
            )
        try:
            job_kwargs[name] = _parse_as_default_type(defaults[name], raw_value)
        except ValueError as error:
            raise RaincheckError(f"bad value for {name}: {raw_value}") from error
    return job(build_session(), args.data, **job_kwargs)


def _parse_as_default_type(default: object, raw_value: str) -> object:
    if isinstance(default, tuple):
        return tuple(map(float, raw_value.split(",")))
    return raw_value if default is None else type(default)(raw_value)


def _read_star_schema(args: Namespace, *required_tables: TableSpec) -> Star:
    if args.warehouse.startswith("jdbc:"):
        return Database(build_session(), args.warehouse).star(required_tables)
    return _open_warehouse(args).star()


def _read_weather(
    temperature_path: str,
    precipitation_path: str,
    latest: bool = False,
    numbered: bool = False,
) -> DataFrame:
    sources = (temperature_path, TEMPERATURE_COLUMNS), (
        precipitation_path,
        PRECIPITATION_COLUMNS,
    )
    return clean_weather(
        *(
            read_series(build_session(), path, columns, numbered)
            for path, columns in sources
        ),
        latest,
    )


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _build_selection(args: Namespace) -> Selection:
    return Selection(
        args.state, args.city, args.category_pattern, args.line_limit, args.chunk_size
    )


def _build_parser() -> ArgumentParser:
    warehouse_opts, query_opts, weather_opts, selection_opts, output_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_opts.add_argument("warehouse", help="folder of the warehouse")
    query_opts.add_argument(
        "warehouse",
        help="folder of the warehouse, or JDBC URI of a database that holds it",
    )
    weather_opts.add_argument(
        "--temperature", required=True, help="CSV with date, min and max in Fahrenheit"
    )
    weather_opts.add_argument(
        "--precipitation",
        required=True,
        help="CSV with date and precipitation in inches",
    )
    selection_opts.add_argument("--state", default=DEFAULT_SELECTION.state)
    selection_opts.add_argument("--city", default=DEFAULT_SELECTION.city)
    selection_opts.add_argument(
        "--category-pattern", default=DEFAULT_SELECTION.category_pattern
    )
    selection_opts.add_argument(
        "--line-limit",
        type=int,
        help="trial run: read only the first lines of each export",
    )
    selection_opts.add_argument(
        "--chunk-size",
        type=int,
        default=DEFAULT_SELECTION.chunk_size,
        help="reviews are limited in steps of this",
    )
    output_opts.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    output_opts.add_argument(
        "--save", metavar="FOLDER", help="write the whole result as Parquet instead"
    )

    parser = ArgumentParser(
        prog="raincheck", description="Relate restaurant ratings to the weather."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[Namespace], DataFrame | None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("reset", _reset, warehouse_opts)
    load_parser = add_command(
        "load", _load, warehouse_opts, weather_opts, selection_opts
    )
    load_parser.add_argument(
        "--businesses", required=True, help="JSON Lines file or folder"
    )
    load_parser.add_argument(
        "--reviews", required=True, help="JSON Lines file or folder"
    )
    load_parser.add_argument(
        "--numbered", action="store_true", help="the records carry their own line_no"
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse the load instead of quarantining rows",
    )
    load_parser.add_argument(
        "--load-id", help="name of this load; by default a digest of the inputs"
    )
    limits_kwargs = {
        "nargs": "+",
        "type": float,
        "metavar": "CELSIUS",
        "help": "ascending limits of the temperature bands",
    }
    add_command("report", _report, query_opts, output_opts).add_argument(
        "--limits", **limits_kwargs
    )
    bands_group = add_command(
        "bands", _bands, query_opts, output_opts
    ).add_mutually_exclusive_group()
    bands_group.add_argument("--limits", **limits_kwargs)
    bands_group.add_argument(
        "--count", type=int, default=5, help="number of bands to choose"
    )
    add_command("sql", _sql, query_opts, output_opts).add_argument("text")
    add_command("check", _check, warehouse_opts)
    add_command("append-reviews", _append_reviews, warehouse_opts).add_argument("files")
    add_command(
        "upsert-restaurants",
        _upsert_restaurants,
        warehouse_opts,
        selection_opts,
        output_opts,
    ).add_argument("files")
    add_command(
        "restate-weather", _restate_weather, warehouse_opts, weather_opts, output_opts
    )
    add_command("extend-dates", _extend_dates, warehouse_opts, weather_opts)
    refresh_parser = add_command(
        "refresh", _refresh, warehouse_opts, weather_opts, selection_opts, output_opts
    )
    refresh_parser.add_argument(
        "--reviews", required=True, help="the review export of the first load"
    )
    refresh_parser.add_argument(
        "--numbered",
        action="store_true",
        help="the first load's records carry their own line_no",
    )
    for name in ("businesses", "reviews", "temperature", "precipitation"):
        refresh_parser.add_argument(
            f"--later-{name}",
            required=True,
            help=f"file or folder of the delivered {name}",
        )
    add_command("score", _score, warehouse_opts, output_opts).add_argument(
        "model", help="folder of a stored low-rating model"
    )
    add_command("sort", _sort, warehouse_opts)
    lookup_group = add_command(
        "lookup", _lookup, warehouse_opts, output_opts
    ).add_mutually_exclusive_group(required=True)
    lookup_group.add_argument(
        "--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    lookup_group.add_argument("--business-id")
    lookup_group.add_argument("--user-id")
    export_parser = add_command("export", _export, warehouse_opts)
    export_parser.add_argument("uri", help="JDBC URI")
    export_parser.add_argument("--connections", type=int, default=8)
    add_command("compact", _compact, warehouse_opts)
    add_command("retired", _retired, warehouse_opts)
    land_parser = add_command("land", _land)
    land_parser.add_argument("inbox")
    land_parser.add_argument("output")
    land_parser.add_argument(
        "--interval", help='keep running and look this often, for example "1 minute"'
    )
    add_command("jobs", _jobs)
    run_parser = add_command("run", _run, selection_opts, output_opts)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data", help="folder of the input tables")
    run_parser.add_argument(
        "--output", help="folder for the tables that the job stores"
    )
    run_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="job parameter",
    )
    return parser

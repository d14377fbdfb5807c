"""Inputs are validated against their declared schemas, whether they use canonical column names or aliases."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from payloom.erp import ORACLE, SAP
from payloom.errors import SchemaError
from payloom.sources.inputs import CatalogInputs, Inputs, read_history
from payloom.sources.mapping_sheet import read_mapping_sheet
from payloom.sources.schemas import DECLARED_SCHEMAS
from payloom.sources.streams import StreamInputs
from payloom.storage.catalog import register_files, scratch_schema
from payloom.storage.stream_sink import run_stream
from tests.support import assert_matches_definition, to_multiset


def read_bronze_table(data_dir, erp) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{erp.table}.parquet")


def test_history_contains_all_bronze_rows(messy_history, messy_dir):
    assert_matches_definition(messy_history, messy_dir, "bronze_history")


@pytest.mark.parametrize("erp", [SAP, ORACLE], ids=lambda erp: erp.name)
def test_column_aliases_resolve_regardless_of_case_and_order(
    spark, messy_dir, tmp_path, erp
):
    bronze = read_bronze_table(messy_dir, erp)
    aliased_table = bronze.rename_columns(
        [erp.aliases.get(name, name).upper() for name in bronze.column_names]
    )
    pq.write_table(
        aliased_table.select(aliased_table.column_names[::-1]),
        tmp_path / f"{erp.table}.parquet",
    )
    assert to_multiset(read_history(spark, tmp_path, [erp])) == to_multiset(
        read_history(spark, messy_dir, [erp])
    )


@pytest.mark.parametrize("reader", [Inputs, StreamInputs])
def test_schema_error_lists_all_missing_columns_and_type_mismatches(
    spark, messy_dir, tmp_path, reader
):
    bronze = read_bronze_table(messy_dir, SAP)
    invalid_table = bronze.drop(["sap_status", "sap_amount"]).append_column(
        "sap_amount", bronze["sap_amount"].cast("double")
    )
    pq.write_table(invalid_table, tmp_path / f"{SAP.table}.parquet")
    with pytest.raises(
        SchemaError,
        match=r"sap_amount is double, not decimal\(18,2\); column sap_status is missing",
    ):
        reader(spark, tmp_path).table(SAP.table)


def write_file(data_dir, erp, file_name, arrow_table):
    (data_dir / f"{erp.table}.parquet").mkdir(exist_ok=True)
    pq.write_table(arrow_table, data_dir / f"{erp.table}.parquet" / file_name)


def test_batch_stream_and_catalog_readers_support_mixed_column_naming(
    spark, messy_dir, tmp_path, table
):
    bronze = read_bronze_table(messy_dir, ORACLE)
    write_file(tmp_path, ORACLE, "july.parquet", bronze[:30])
    aliases = [ORACLE.aliases.get(name, name).upper() for name in bronze.column_names]
    write_file(tmp_path, ORACLE, "august.parquet", bronze[30:].rename_columns(aliases))
    expected = to_multiset(read_history(spark, messy_dir, [ORACLE]))
    assert to_multiset(read_history(spark, tmp_path, [ORACLE])) == expected

    run_stream(
        StreamInputs(spark, tmp_path).history([ORACLE]),
        table,
        lambda batch: batch.append(table, batch.rows),
    )
    assert to_multiset(table.read()) == expected
    with scratch_schema(spark) as schema:
        register_files(
            spark,
            f"{schema}.{ORACLE.table}",
            Inputs(spark, tmp_path).address(ORACLE.table),
        )
        arrivals = CatalogInputs(spark, schema).arrivals([ORACLE])
        assert to_multiset(arrivals.drop("load_id")) == expected
        assert arrivals.select("load_id").distinct().count() == 2


@pytest.mark.parametrize("name", ["a first.parquet", "z last.parquet"])
@pytest.mark.parametrize("fault", ["is missing", "is double"])
def test_schema_error_identifies_invalid_file(spark, messy_dir, tmp_path, name, fault):
    bronze = read_bronze_table(messy_dir, SAP)
    invalid_table = bronze.drop(["sap_amount"])
    if fault == "is double":
        invalid_table = invalid_table.append_column(
            "sap_amount", bronze["sap_amount"].cast("double")
        )
    write_file(tmp_path, SAP, "sound.parquet", bronze)
    write_file(tmp_path, SAP, name, invalid_table)
    with pytest.raises(SchemaError, match=f"{name}: column sap_amount {fault}"):
        Inputs(spark, tmp_path).table(SAP.table)


@pytest.mark.parametrize("name", ["sap_change_feed", "fx_rates", "field_mappings"])
def test_missing_column_is_detected_for_every_data_type(
    spark, messy_dir, tmp_path, name
):
    source_table = pq.read_table(Path(messy_dir) / f"{name}.parquet")
    for column in {
        dtype: column for column, dtype in DECLARED_SCHEMAS[name].items()
    }.values():
        table_dir = tmp_path / column / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        pq.write_table(source_table, table_dir / "sound.parquet")
        pq.write_table(source_table.drop([column]), table_dir / "faulty.parquet")
        with pytest.raises(
            SchemaError, match=f"faulty.parquet: column {column} is missing"
        ):
            Inputs(spark, table_dir.parent).table(name)


def test_stream_fails_on_invalid_file_added_after_creation(
    spark, messy_dir, tmp_path, table
):
    bronze = read_bronze_table(messy_dir, SAP)
    write_file(tmp_path, SAP, "sound.parquet", bronze)
    stream = StreamInputs(spark, tmp_path).table(SAP.table)
    write_file(tmp_path, SAP, "later.parquet", bronze.drop(["sap_due_date"]))
    with pytest.raises(
        SchemaError, match="later.parquet: column sap_due_date is missing"
    ):
        run_stream(stream, table, lambda batch: batch.append(table, batch.rows))
    assert not table.exists()


def test_stream_can_start_on_empty_directory(spark, tmp_path):
    (tmp_path / "sap_change_feed.parquet").mkdir()
    assert (
        dict(StreamInputs(spark, tmp_path).table("sap_change_feed").dtypes)
        == DECLARED_SCHEMAS["sap_change_feed"]
    )


def test_mapping_sheet_is_parsed_into_field_mappings_schema(spark, tmp_path):
    sheet_path = tmp_path / "sheet.csv"
    sheet_path.write_text(
        "System,From,Type,To,Type,Required,How,Notes,State\n"
        'Baan IV,BAN_AMOUNT,number,INVOICE_AMOUNT,"NUMBER(18,2)",Yes,Direct map,"Gross, ""as billed""\na→b",Agreed\n'
        'Workday,WD_APPROVAL_STATUS,text,APPROVAL_STATUS,TEXT,Yes,Map values,"Paid→APPROVED, On Hold → PENDING.",\n'
        "Workday,WD_TENANT_ID,text,—,—,No,DROP,,Agreed\n",
        encoding="utf-8",
    )
    mappings = read_mapping_sheet(spark, str(sheet_path))
    assert dict(mappings.dtypes) == DECLARED_SCHEMAS["field_mappings"]
    statuses = [("Paid", "APPROVED"), ("On Hold", "PENDING")]
    assert mappings.collect() == [
        ("BAAN", "ban_amount", "invoice_amount", "NUMBER(18,2)", True, None),
        ("WORKDAY", "wd_approval_status", "approval_status", "TEXT", True, statuses),
        ("WORKDAY", "wd_tenant_id", None, None, False, None),
    ]

"""Source table readers, schemas and metadata shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from tabsift.operators.columns import normalize_names
from tabsift.operators.lookups import CodeTable
from tabsift.sources.parquet import read_table

PROPERTIES = "properties_2017"
TRANSACTIONS = "predictions_2017"
CUSTOMERS = "mall_customers"
FLOWERS = "flowers"
POINT_LINES = "point_lines"

# Explicit schemas for streaming reads and for cached CSVs with no stored schema.
PROPERTY_SCHEMA = """
    id bigint, parcelid bigint, airconditioningtypeid bigint, architecturalstyletypeid bigint,
    bathroomcnt double, bedroomcnt double, buildingclasstypeid bigint, buildingqualitytypeid bigint,
    calculatedfinishedsquarefeet double, fips bigint, fullbathcnt double, garagecarcnt double,
    heatingorsystemtypeid bigint, latitude double, longitude double, lotsizesquarefeet double, poolcnt double,
    propertycountylandusecode string, propertylandusetypeid bigint, propertyzoningdesc string, regionidzip bigint,
    roomcnt double, storytypeid bigint, typeconstructiontypeid bigint, unitcnt double, yearbuilt double,
    taxvaluedollarcnt double, assessmentyear bigint, taxamount double, taxdelinquencyflag string
"""
TRANSACTION_SCHEMA = (
    "parcelid bigint, logerror double, transactiondate date, loaded_at timestamp_ntz"
)
CUSTOMER_SCHEMA = """
    customer_id bigint, gender string, age bigint, annual_income bigint, spending_score bigint,
    transportation string, group_size bigint, hair_color string, loaded_at timestamp_ntz
"""
POINT_LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"

# Maps each lookup table to its description column and that column's snapshot alias. The join key is '<table>id'.
# Downstream consumers of the snapshot depend on the misspelling 'archtectural_style'.
CODE_TABLES = {
    "airconditioningtype": ("airconditioningdesc", "ac_type"),
    "architecturalstyletype": ("architecturalstyledesc", "archtectural_style"),
    "buildingclasstype": ("buildingclassdesc", "bldg_class"),
    "heatingorsystemtype": ("heatingorsystemdesc", "heating"),
    "propertylandusetype": ("propertylandusedesc", "property_type"),
    "storytype": ("storydesc", "story"),
    "typeconstructiontype": ("typeconstructiondesc", "construction_type"),
}
LAND_USE = "propertylandusetype"

# County names by FIPS code.
COUNTIES = {6037: "LA", 6059: "Orange", 6111: "Ventura"}

# Main numeric property columns, in pair plot order.
MAIN_MEASURES = (
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "fullbathcnt",
    "latitude",
    "longitude",
    "roomcnt",
    "unitcnt",
    "yearbuilt",
    "taxvaluedollarcnt",
    "taxamount",
)
PAIR_PLOT_BINS = 20

# Columns that must be nonzero in a valid home record.
NONZERO_COLUMNS = (
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "bedroomcnt",
    "bathroomcnt",
)


def read_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the assessor's property records. ``id`` is unique; a parcel can have several records."""
    return read_table(spark, data_dir, PROPERTIES)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parcel sales and their price estimate errors. The table has no primary key and may contain duplicates."""
    return read_table(spark, data_dir, TRANSACTIONS)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mall customers table, keyed by ``customer_id``."""
    return read_table(spark, data_dir, CUSTOMERS)


def read_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured flowers, by ``flower_id``. Names such as ``Sepal.Length`` become ``sepal_length``."""
    return normalize_names(read_table(spark, data_dir, FLOWERS))


def point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the 2-D point CSV files, keyed by ``line_id``."""
    return read_table(spark, data_dir, POINT_LINES)


def read_code_table(spark: SparkSession, data_dir: str, name: str) -> CodeTable:
    """Read the lookup table ``name``, as defined in ``CODE_TABLES``."""
    code_col, (description_col, output_col) = f"{name}id", CODE_TABLES[name]
    lookup_df = read_table(
        spark, data_dir, name, f"{code_col} bigint, {description_col} string"
    )
    return CodeTable(name, lookup_df, code_col, description_col, output_col)


def read_code_tables(spark: SparkSession, data_dir: str) -> list[CodeTable]:
    """Read every lookup table in ``CODE_TABLES``, in order."""
    return [read_code_table(spark, data_dir, name) for name in CODE_TABLES]

"""The curated data model: table schemas, keys and foreign keys.

One declaration drives conformance (column order and types), validation (keys and foreign keys)
and loading (declared column types).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


@dataclass(frozen=True)
class TableContract:
    name: str
    group: str
    ddl: str
    keys: tuple[str, ...] = ()
    parents: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> StructType:
        return _parse_datatype_string(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TABLES: dict[str, TableContract] = {
    t.name: t
    for t in [
        TableContract(
            "ob_dim_application", "ob",
            "ApplNo string, ApplType string, ApplicantName string, ApplStatus string, "
            "FirstApprovalDate date, LastUpdateDate date",
            keys=("ApplNo",),
        ),
        TableContract(
            "ob_dim_product", "ob",
            "ApplNo string, ProductNo string, TradeName string, ActiveIngredient string, Strength string, "
            "DosageForm string, Route string, ReferenceListedDrugFlag string, ReferenceStandardFlag string, "
            "MarketingStatus string, TECode string, RxCUI_Ingredient string, RxCUI_Product string, "
            "LastUpdateDate date",
            keys=("ApplNo", "ProductNo"),
            parents=("ob_dim_application",),
        ),
        TableContract("ob_dim_tecode", "ob", "TECode string, TEDescription string"),
        TableContract(
            "ob_dim_product_te", "ob", "ApplNo string, ProductNo string, TECode string",
            parents=("ob_dim_product",),
        ),
        TableContract(
            "ob_fact_exclusivity", "ob",
            "ApplNo string, ProductNo string, ExclusivityCode string, ExclusivityEndDate date, "
            "Notes string, FileDate date",
            parents=("ob_dim_product",),
        ),
        TableContract(
            "ob_fact_patent", "ob",
            "ApplNo string, ProductNo string, PatentNo string, PatentExpiration date, "
            "DrugSubstanceFlag string, DrugProductFlag string, PatentUseCode string, "
            "DelistRequested string, PediatricExtension string, FileDate date",
            parents=("ob_dim_product",),
        ),
        TableContract(
            "pb_dim_product", "pb",
            "BLANumber string, ProperName string, ProprietaryName string, Applicant string, "
            "DosageForm string, Route string, Strength string, ReferenceProductName string, "
            "IsReferenceProductFlag string, BLAApprovalDate date",
        ),
        TableContract(
            "pb_dim_biosimilar", "pb",
            "BLANumber string, BiosimilarProprietaryName string, BiosimilarProperName string, "
            "ReferenceProductName string, ReferenceBLANumber string, InterchangeabilityFlag string, "
            "LicensureDate date",
            parents=("pb_dim_product",),
        ),
        TableContract(
            "pb_fact_exclusivity", "pb",
            "BLANumber string, ReferenceProductName string, ExclusivityType string, "
            "ExclusivityEndDate date, Notes string",
            parents=("pb_dim_product",),
        ),
        TableContract(
            "pb_dim_application", "pb",
            "BLANumber string, Applicant string, Status string, OriginalLicensureDate date, "
            "LastUpdateDate date",
            keys=("BLANumber",),
            parents=("pb_dim_product",),
        ),
        TableContract(
            "rxnorm_dim_ingredient", "rxnorm",
            "IngredientRxCUI string, GenericName string, AtcClass string, OrphanFlag int, SpecialtyFlag int",
            keys=("IngredientRxCUI",),
        ),
        TableContract(
            "rxnorm_dim_product", "rxnorm",
            "ProductRxCUI string, IngredientRxCUI string, RxTTY string, PreferredName string, "
            "BrandName string, GenericName string, DosageForm string, Route string, Strength string",
            keys=("ProductRxCUI",),
            parents=("rxnorm_dim_ingredient",),
        ),
        TableContract(
            "rxnorm_dim_productpack", "rxnorm",
            "IngredientRxCUI string, ProductRxCUI string, NDC11 string, PackSize string, UoM string, "
            "UnitsPerPack decimal(18,4), GTIN string, RefrigeratedFlag int, IsCurrent int",
            parents=("rxnorm_dim_product",),
        ),
    ]
}

CURATED_TABLES: tuple[str, ...] = tuple(TABLES)
GROUPS: tuple[str, ...] = ("ob", "pb", "rxnorm")


@dataclass(frozen=True)
class ForeignKey:
    child: str
    parent: str
    columns: tuple[str, ...]


# The checked child-to-parent relations of the model.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("ob_dim_product", "ob_dim_application", ("ApplNo",)),
    ForeignKey("ob_fact_patent", "ob_dim_product", ("ApplNo", "ProductNo")),
    ForeignKey("ob_fact_exclusivity", "ob_dim_product", ("ApplNo", "ProductNo")),
    ForeignKey("ob_dim_product_te", "ob_dim_product", ("ApplNo", "ProductNo")),
    ForeignKey("pb_dim_biosimilar", "pb_dim_product", ("BLANumber",)),
    ForeignKey("pb_fact_exclusivity", "pb_dim_product", ("BLANumber",)),
    ForeignKey("pb_dim_application", "pb_dim_product", ("BLANumber",)),
    ForeignKey("rxnorm_dim_product", "rxnorm_dim_ingredient", ("IngredientRxCUI",)),
    ForeignKey("rxnorm_dim_productpack", "rxnorm_dim_product", ("ProductRxCUI",)),
)

KEYED_TABLES: tuple[str, ...] = (
    "ob_dim_application",
    "ob_dim_product",
    "pb_dim_application",
    "rxnorm_dim_ingredient",
    "rxnorm_dim_product",
)


def load_order() -> list[str]:
    """Curated tables with every parent before its children."""
    done: list[str] = []

    def visit(name: str) -> None:
        if name in done:
            return
        for parent in TABLES[name].parents:
            visit(parent)
        done.append(name)

    for name in TABLES:
        visit(name)
    return done


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project onto the table's columns in contract order, adding missing ones as typed nulls."""
    present = set(df.columns)
    cols = []
    for f in TABLES[table].schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)

"""Schemas for the nine dimension tables and five fact tables: columns, string widths and keys."""

from pyspark.sql.types import DateType, IntegerType, LongType, VarcharType

from tallyhouse.functions.dates import DateRange
from tallyhouse.functions.money import CENTS, MONEY
from tallyhouse.storage.spec import ForeignKey, TableSpec

BIGINT = LongType()
INT = IntegerType()
DATE = DateType()

# Default date range for dim_date. Quotas outside the range are excluded from all fact tables.
DEFAULT_CALENDAR = DateRange.years(2010, 2014)

DIM_EMPLOYEE = TableSpec(
    "dim_employee",
    {
        "employee_id": BIGINT,
        "first_name": VarcharType(50),
        "last_name": VarcharType(50),
        "department_id": BIGINT,
        "department_name": VarcharType(50),
        "job_title": VarcharType(50),
        "hire_date": DATE,
        "gender": VarcharType(1),
        "marital_status": VarcharType(1),
    },
    key=("employee_id", "department_id"),
)

DIM_TRAINING = TableSpec(
    "dim_training",
    {
        "training_id": BIGINT,
        "training_name": VarcharType(100),
        "department_id": BIGINT,
        "training_category": VarcharType(50),
        "training_location": VarcharType(50),
        "training_duration": INT,
    },
    key=("training_id",),
)

DIM_MANAGER = TableSpec(
    "dim_manager",
    {
        "manager_id": BIGINT,
        "manager_name": VarcharType(100),
        "department_id": BIGINT,
        "manager_job_title": VarcharType(50),
        "manager_hire_date": DATE,
    },
    key=("manager_id", "department_id"),
)

DIM_DEPARTMENT = TableSpec(
    "dim_department",
    {
        "department_id": BIGINT,
        "department_name": VarcharType(50),
        "number_of_employees": BIGINT,
    },
    key=("department_id",),
)

DIM_JOB_ROLE = TableSpec(
    "dim_job_role",
    {
        "job_role_id": BIGINT,
        "department_id": BIGINT,
        "job_title": VarcharType(50),
        "employee_count": BIGINT,
    },
    key=("job_role_id",),
)

DIM_SALES = TableSpec(
    "dim_sales",
    {
        "sales_person_id": BIGINT,
        "quota": CENTS,
        "quota_date": DATE,
        "commission_pct": CENTS,
        "sales_last_year": CENTS,
        "current_total_sales": CENTS,
    },
    key=("sales_person_id", "quota_date"),
)

DIM_DATE = TableSpec(
    "dim_date",
    {
        "full_date_alternate_key": DATE,
        "date_year": INT,
        "date_month": INT,
        "date_quarter": INT,
        "day_of_week": INT,
        "week_of_month": INT,
        "day_name": VarcharType(20),
    },
    key=("full_date_alternate_key",),
)

# Product attributes that are denormalized onto every row of the order line tables.
PRODUCT_DETAIL_COLUMNS = (
    "product_name",
    "product_subcategory",
    "product_category",
    "standard_cost",
    "list_price",
)

DIM_PRODUCT_SALES = TableSpec(
    "dim_product_sales",
    {
        "product_id": BIGINT,
        "product_name": VarcharType(100),
        "standard_cost": MONEY,
        "list_price": MONEY,
        "sales_order_id": BIGINT,
        "order_qty": INT,
        "product_subcategory": VarcharType(255),
        "product_category": VarcharType(255),
        "online_order_flag": INT,
    },
    key=("product_id", "sales_order_id"),
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    {
        "customer_id": BIGINT,
        "customer_name": VarcharType(50),
        "territory_id": BIGINT,
        "sales_person_id": BIGINT,
        "account_number": VarcharType(40),
        "sales_order_id": BIGINT,
        "total_due": CENTS,
        "address_id": BIGINT,
        "customer_email_address": VarcharType(50),
        "phone_number": VarcharType(50),
    },
    key=("customer_id", "sales_order_id", "address_id"),
    sort_by=("customer_id",),
)

FACT_MAN_POWER = TableSpec(
    "fact_man_power",
    {
        "fact_man_power_id": BIGINT,
        "department_id": BIGINT,
        "department_name": VarcharType(50),
        "manager_id": BIGINT,
        "manager_name": VarcharType(100),
        "job_role_id": BIGINT,
        "job_title": VarcharType(50),
        "number_of_employees": BIGINT,
    },
    key=("fact_man_power_id",),
    foreign_keys=(
        ForeignKey(("manager_id", "department_id"), DIM_MANAGER),
        ForeignKey(("manager_id", "department_id"), DIM_EMPLOYEE),
        ForeignKey(("department_id",), DIM_DEPARTMENT),
        ForeignKey(("job_role_id",), DIM_JOB_ROLE),
    ),
)

FACT_EMPLOYEE_PERFORMANCE = TableSpec(
    "fact_employee_performance",
    {
        "fact_personel_sales_id": BIGINT,
        "sales_person_id": BIGINT,
        "department_id": BIGINT,
        "name": VarcharType(100),
        "hire_date": DATE,
        "quota": CENTS,
        "quota_date": DATE,
        "commission_pct": CENTS,
        "sales_last_year": CENTS,
        "current_total_sales": CENTS,
    },
    key=("fact_personel_sales_id",),
    foreign_keys=(
        ForeignKey(("sales_person_id", "quota_date"), DIM_SALES),
        ForeignKey(("sales_person_id", "department_id"), DIM_EMPLOYEE),
        ForeignKey(("quota_date",), DIM_DATE),
    ),
)

FACT_MANAGER_SALES = TableSpec(
    "fact_manager_sales",
    {
        "department_id": BIGINT,
        "manager_id": BIGINT,
        "manager_name": VarcharType(50),
        "job_title": VarcharType(50),
        "hire_date": DATE,
        "quota_date": DATE,
        "quota": CENTS,
        "total_sales": CENTS,
    },
    key=("manager_id", "quota_date"),
    foreign_keys=(
        ForeignKey(("manager_id", "department_id"), DIM_MANAGER),
        ForeignKey(("manager_id", "quota_date"), DIM_SALES),
        ForeignKey(("quota_date",), DIM_DATE),
    ),
)

FACT_EMPLOYEE_TRAINING = TableSpec(
    "fact_employee_training",
    {
        "training_id": BIGINT,
        "training_name": VarcharType(50),
        "department_id": BIGINT,
        "department_name": VarcharType(50),
        "manager_id": BIGINT,
        "training_category": VarcharType(50),
        "training_duration": INT,
        "training_location": VarcharType(20),
        "employee_id": BIGINT,
    },
    key=("training_id", "manager_id", "department_name"),
    foreign_keys=(
        ForeignKey(("employee_id", "department_id"), DIM_EMPLOYEE),
        ForeignKey(("manager_id", "department_id"), DIM_MANAGER),
        ForeignKey(("department_id",), DIM_DEPARTMENT),
        ForeignKey(("training_id",), DIM_TRAINING),
    ),
)

FACT_INTERNET_SALES = TableSpec(
    "fact_internet_sales",
    {
        "customer_id": BIGINT,
        "address_id": BIGINT,
        "product_id": BIGINT,
        "product_name": VarcharType(50),
        "product_category": VarcharType(50),
        "product_subcategory": VarcharType(50),
        "sales_order_id": BIGINT,
        "list_price": CENTS,
        "total_due": CENTS,
    },
    key=("customer_id", "address_id", "product_id", "sales_order_id"),
    # The order ID comes first because joins sort fastest when the most selective column leads the join key.
    foreign_keys=(
        ForeignKey(("sales_order_id", "customer_id", "address_id"), DIM_CUSTOMER),
        ForeignKey(("sales_order_id", "product_id"), DIM_PRODUCT_SALES),
    ),
)

DIMENSIONS = (
    DIM_EMPLOYEE,
    DIM_TRAINING,
    DIM_MANAGER,
    DIM_DEPARTMENT,
    DIM_JOB_ROLE,
    DIM_SALES,
    DIM_DATE,
    DIM_PRODUCT_SALES,
    DIM_CUSTOMER,
)
FACTS = (
    FACT_MAN_POWER,
    FACT_EMPLOYEE_PERFORMANCE,
    FACT_MANAGER_SALES,
    FACT_EMPLOYEE_TRAINING,
    FACT_INTERNET_SALES,
)
TABLES = DIMENSIONS + FACTS

"""Aggregate each person's emails and phone numbers to avoid cross joining them.

The customer dimension has a candidate row for every (email, phone) pair and rejects all of them
if there is more than one. Pairs rejected for the same reasons can be represented by a single row, so a
person's contacts are aggregated into two groups: values that fit the column width and values that exceed it.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    struct,
    when,
)

from tallyhouse.operators.constraints import deduplicate_with_counts, is_too_long
from tallyhouse.operators.joins import skewed_join, union_all
from tallyhouse.plans.schema import DIM_CUSTOMER
from tallyhouse.sizing import hint_shuffle_if_large
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.spec import COPIES_COLUMN

CONFLICTING_CONTACTS_TABLE = "dim_customer_rival_contacts"


class ContactType(NamedTuple):
    """Names for a contact type: array column in `person`, flat table and column, dimension column, summary column."""

    as_list: str
    table: str
    flat_column: str
    column: str
    summary: str

    def values(self, extracts: Extracts) -> DataFrame:
        """Return one row per contact record, with `customer_id`, `value` and the customer's count of `records`."""
        person_df = extracts["person"]
        customer_id = col("business_entity_id").alias("customer_id")
        if self.as_list in person_df.columns:
            record_count = size(self.as_list).cast("long").alias("records")
            return person_df.select(
                customer_id, explode(self.as_list).alias("value"), record_count
            )
        contacts_df = extracts[self.table].select(
            customer_id, col(self.flat_column).alias("value")
        )
        return skewed_join(
            contacts_df,
            contacts_df.groupBy("customer_id").agg(count("*").alias("records")),
            "customer_id",
        )

    def is_overlong(self, value: Column | str) -> Column:
        return coalesce(
            is_too_long(value, DIM_CUSTOMER.widths[self.column]), lit(False)
        )


EMAIL = ContactType(
    "email_addresses",
    "email_address",
    "email_address",
    "customer_email_address",
    "emails",
)
PHONE = ContactType(
    "phone_numbers", "person_phone", "phone_number", "phone_number", "phones"
)
CONTACT_TYPES = (EMAIL, PHONE)


def build_person_contacts(extracts: Extracts) -> DataFrame:
    """Add `emails` and `phones` to each person: the minimum `value` and the `copies` of each non-empty length group."""
    persons_df = extracts["person"]
    for contact_type in CONTACT_TYPES:
        if contact_type.as_list in persons_df.columns:
            persons_df = persons_df.withColumn(
                contact_type.summary, _summarize_contact_array(contact_type)
            )
        else:
            persons_df = persons_df.join(
                _summarize_contact_table(contact_type, extracts[contact_type.table]),
                "business_entity_id",
                "left",
            )
    return persons_df


def find_conflicting_contacts(extracts: Extracts) -> DataFrame:
    """List all emails of customers with more than one, and likewise phones. The rejects table only counts them."""
    contacts_df = union_all(
        contact_type.values(extracts).withColumn(
            "column_name", lit(contact_type.column)
        )
        for contact_type in CONTACT_TYPES
    )
    conflicts_df = deduplicate_with_counts(
        contacts_df.where(col("records") > 1), "customer_id", "column_name", "value"
    )
    return conflicts_df.join(
        hint_shuffle_if_large(extracts["sales_customer"]), "customer_id", "left_semi"
    )


def _build_summary_entry(value: Column, row_count: Column) -> Column:
    return struct(value.alias("value"), row_count.cast("long").alias(COPIES_COLUMN))


def _summarize_contact_array(contact_type: ContactType) -> Column:
    values = col(contact_type.as_list)
    valid_values = F.filter(values, lambda value: ~contact_type.is_overlong(value))
    overlong_values = F.filter(values, contact_type.is_overlong)
    entries = (
        _build_summary_entry(array_min(group), array_size(group))
        for group in (valid_values, overlong_values)
    )
    return F.filter(array(*entries), lambda entry: entry[COPIES_COLUMN] > 0)


def _summarize_contact_table(
    contact_type: ContactType, contacts_df: DataFrame
) -> DataFrame:
    value = col(contact_type.flat_column)
    is_overlong = contact_type.is_overlong(contact_type.flat_column)
    entries = (
        _build_summary_entry(F.min(when(in_group, value)), count_if(in_group))
        for in_group in (~is_overlong, is_overlong)
    )
    summary = F.filter(array(*entries), lambda entry: entry[COPIES_COLUMN] > 0)
    return contacts_df.groupBy("business_entity_id").agg(
        summary.alias(contact_type.summary)
    )

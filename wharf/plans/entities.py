"""Entity extracts: the dimension snapshots and the purchase-order fact.

Each extract is one lazy plan: filter on the modification mark (pushed into
the Parquet scan), left or inner lookups projected to key and label,
the run stamp, and one final projection that renders ids and times as text
and cleanses line breaks.  Lookup tables are read whole; only the driving
table is filtered by the mark.

Text rules: dimensions turn each LF and CR into a space; the fact deletes
them; subsidiaries keep them.  Source ids render without a fractional
part and times as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.render import TextRule, render
from wharf.functions.text import concat_label, newlines_prefixed, newlines_removed, newlines_to_space
from wharf.operators.columns import RUN_ID, filter_by_type, modified_since, stamp_run_id
from wharf.operators.lookups import exclude, lookup, required_lookup, role_lookups, scope
from wharf.sources.tables import Sources

Mark = dt.datetime | str | None

MODIFIED = "date_last_modified"
PURCHASE_ORDER = "Purchase Order"
DEFAULT_SUBSIDIARY = "Ember Inc."

ACCOUNT_ROLES = {
    "asset_account": "asset_account_id",
    "expense_account": "expense_account_id",
    "income_account": "income_account_id",
    "bill_exch_rate_var_account": "bill_exch_rate_var_account_id",
    "bill_price_variance_account": "bill_price_variance_account_id",
    "bill_qty_variance_account": "bill_qty_variance_account_id",
    "prod_price_var_account": "prod_price_var_account_id",
    "prod_qty_var_account": "prod_qty_var_account_id",
}


def finish(df: DataFrame, run_id: int | Column, text_rule: TextRule) -> DataFrame:
    """Stamp the run id first and render every other column."""
    return render(stamp_run_id(df, run_id), text_rule, keep=(RUN_ID,))


def custom_list(src: Sources, list_name: str) -> DataFrame:
    """One of the small ERP lists kept together in ``custom_lists``."""
    return src.custom_lists.where(F.col("list_name") == F.lit(list_name))


def currencies(src: Sources, run_id: int, mark: Mark = None) -> DataFrame:
    df = modified_since(src.currencies, MODIFIED, mark)
    return finish(df, run_id, newlines_to_space)


def payment_terms(src: Sources, run_id: int, mark: Mark = None) -> DataFrame:
    """Payment terms use a strict bound: rows exactly at the mark are left out."""
    df = modified_since(src.payment_terms, MODIFIED, mark, inclusive=False)
    return finish(df, run_id, newlines_to_space)


def subsidiaries(src: Sources, run_id: int, mark: Mark = None, newline_prefix: str = "") -> DataFrame:
    """Subsidiaries with their base currency's name; text keeps its line breaks."""
    df = modified_since(src.subsidiaries, MODIFIED, mark)
    df = lookup(df, src.currencies, "base_currency_id", "currency_id", {"base_currency": "name"})
    return finish(df, run_id, lambda c: newlines_prefixed(c, newline_prefix))


def classes(src: Sources, run_id: int, mark: Mark = None) -> DataFrame:
    df = modified_since(src.classes, MODIFIED, mark)
    return finish(df, run_id, newlines_to_space)


def vendors(src: Sources, run_id: int, mark: Mark = None) -> DataFrame:
    df = modified_since(src.vendor_master, MODIFIED, mark)
    df = lookup(df, src.currencies, "currency_id", "currency_id", {"currency_name": "name"})
    df = lookup(df, src.subsidiaries, "subsidiary", "subsidiary_id", {"subsidiary_name": "name"})
    df = lookup(df, custom_list(src, "line_of_business"), "line_of_business_id", "entry_id", {"line_of_business": "name"})
    df = lookup(df, custom_list(src, "vendor_type"), "vendor_type_id", "entry_id", {"vendor_type": "name"})
    return finish(df, run_id, newlines_to_space)


def employees(src: Sources, run_id: int, mark: Mark = None) -> DataFrame:
    """Employees with a required subsidiary and optional people, class, location, department."""
    people = src.employees
    df = modified_since(people, MODIFIED, mark)
    df = required_lookup(df, src.subsidiaries, "subsidiary_id", "subsidiary_id", {"subsidiary_name": "name"})
    df = lookup(df, people, "supervisor_id", "employee_id", {"supervisor_name": "name"})
    df = lookup(df, people, "approver_id", "employee_id", {"approver_name": "name"})
    df = lookup(df, src.classes, "class_id", "class_id", {"class_name": "name"})
    df = lookup(df, src.locations, "location_id", "location_id", {"location_name": "name"})
    df = lookup(df, custom_list(src, "department"), "department_id", "entry_id", {"department": "name"})
    return finish(df, run_id, newlines_to_space)


def items(src: Sources, run_id: int, mark: Mark = None, subsidiary_name: str = DEFAULT_SUBSIDIARY) -> DataFrame:
    """Items sold in one named subsidiary, without tax items, with their lookup labels."""
    master = src.item_master
    df = modified_since(master, MODIFIED, mark)
    df = exclude(df, "item_id", custom_list(src, "tax_item"), "item_id")
    df = scope(
        df,
        "item_id",
        src.item_subsidiary_map,
        "item_id",
        "subsidiary_id",
        src.subsidiaries,
        "subsidiary_id",
        F.col("name") == F.lit(subsidiary_name),
        {"subsidiary_name": "name"},
    )
    df = lookup(df, master, "parent_id", "item_id", {"parent_item": "itemid"})
    df = lookup(df, src.classes, "class_id", "class_id", {"class_name": "name"})
    df = lookup(df, custom_list(src, "department"), "department_id", "entry_id", {"department": "name"})
    df = lookup(df, src.locations, "location_id", "location_id", {"location_name": "name"})
    df = lookup(df, src.vendor_master, "vendor_id", "vendor_id", {"vendor_name": "name"})
    for label, key, list_name in (
        ("isbn", "isbn_id", "isbn"),
        ("item_type", "item_type_id", "item_type"),
        ("product_category", "product_category_id", "product_category"),
        ("product_classification", "product_classification_id", "product_classification"),
        ("product_type", "product_type_id", "product_type"),
        ("series_family", "series_family_id", "series_family"),
    ):
        df = lookup(df, custom_list(src, list_name), key, "entry_id", {label: "name"})
    accounts = custom_list(src, "account").select(
        "entry_id", concat_label(F.col("code"), F.col("name")).alias("_label")
    )
    df = role_lookups(df, accounts, "entry_id", "_label", ACCOUNT_ROLES)
    df = df.select(
        "item_id",
        "parent_id",
        "itemid",
        "displayname",
        "salesdescription",
        "cost",
        "isinactive",
        MODIFIED,
        "subsidiary_name",
        "parent_item",
        "class_name",
        "department",
        "location_name",
        "vendor_name",
        "isbn",
        "item_type",
        "product_category",
        "product_classification",
        "product_type",
        "series_family",
        *ACCOUNT_ROLES.keys(),
    )
    return finish(df, run_id, newlines_to_space)


def locations(src: Sources, run_id: int, mark: Mark = None) -> DataFrame:
    """Locations snapshot: every column, cleansed like the other dimensions."""
    df = modified_since(src.locations, MODIFIED, mark)
    return finish(df, run_id, newlines_to_space)


def tax_items(src: Sources, run_id: int, mark: Mark = None) -> DataFrame:
    """Tax items snapshot: the ``tax_item`` entries of the ERP lists."""
    df = modified_since(custom_list(src, "tax_item"), MODIFIED, mark).drop("list_name")
    return finish(df, run_id, newlines_to_space)


def purchase_orders(src: Sources, run_id: int, mark: Mark = None) -> DataFrame:
    """Purchase-order transactions changed at or after the mark; line breaks deleted.

    Repeated rows and versions stay as they are; the fact keeps history.
    """
    df = filter_by_type(src.transactions, "transaction_type", PURCHASE_ORDER)
    df = modified_since(df, MODIFIED, mark)
    return finish(df, run_id, newlines_removed)


Extract = Callable[..., DataFrame]

DIMENSIONS: dict[str, Extract] = {
    "CURRENCIES": currencies,
    "PAYMENT_TERMS": payment_terms,
    "SUBSIDIARIES": subsidiaries,
    "CLASSES": classes,
    "VENDORS": vendors,
    "EMPLOYEES": employees,
    "ITEMS": items,
    "LOCATIONS": locations,
    "TAX_ITEMS": tax_items,
}

FACTS: dict[str, Extract] = {"PURCHASE_ORDERS": purchase_orders}

EXTRACTS: dict[str, Extract] = {**DIMENSIONS, **FACTS}


# The same extracts as DuckDB SQL (run id 1, full-load mark), for the tests.

CURRENCIES_SNAPSHOT_SQL = """
SELECT 1::BIGINT AS RunID,
       CAST(currency_id AS VARCHAR) AS currency_id,
       translate(currency_extid, chr(10) || chr(13), '  ') AS currency_extid,
       translate(is_inactive, chr(10) || chr(13), '  ') AS is_inactive,
       translate(name, chr(10) || chr(13), '  ') AS name,
       precision_0,
       translate(symbol, chr(10) || chr(13), '  ') AS symbol,
       strftime(date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified
FROM currencies
WHERE date_last_modified >= TIMESTAMP '1900-01-01 00:00:00'
"""

PAYMENT_TERMS_SNAPSHOT_SQL = """
SELECT 1::BIGINT AS RunID,
       CAST(payment_terms_id AS VARCHAR) AS payment_terms_id,
       translate(payment_terms_extid, chr(10) || chr(13), '  ') AS payment_terms_extid,
       translate(name, chr(10) || chr(13), '  ') AS name,
       translate(date_driven, chr(10) || chr(13), '  ') AS date_driven,
       days_until_due, discount_days, minimum_days,
       translate(percentage_discount, chr(10) || chr(13), '  ') AS percentage_discount,
       translate(isinactive, chr(10) || chr(13), '  ') AS isinactive,
       translate(is_preferred, chr(10) || chr(13), '  ') AS is_preferred,
       strftime(date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified
FROM payment_terms
WHERE date_last_modified > TIMESTAMP '1900-01-01 00:00:00'
"""

SUBSIDIARIES_SNAPSHOT_SQL = """
SELECT 1::BIGINT AS RunID,
       CAST(s.subsidiary_id AS VARCHAR) AS subsidiary_id,
       CAST(s.parent_id AS VARCHAR) AS parent_id,
       CAST(s.base_currency_id AS VARCHAR) AS base_currency_id,
       s.name, s.full_name, s.legal_name, s.federal_number, s.is_elimination, s.isinactive,
       strftime(s.date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified,
       c.name AS base_currency
FROM subsidiaries s LEFT JOIN currencies c ON s.base_currency_id = c.currency_id
WHERE s.date_last_modified >= TIMESTAMP '1900-01-01 00:00:00'
"""

CLASSES_SNAPSHOT_SQL = """
SELECT 1::BIGINT AS RunID,
       CAST(class_id AS VARCHAR) AS class_id,
       CAST(parent_id AS VARCHAR) AS parent_id,
       translate(class_extid, chr(10) || chr(13), '  ') AS class_extid,
       translate(name, chr(10) || chr(13), '  ') AS name,
       translate(full_name, chr(10) || chr(13), '  ') AS full_name,
       translate(line_of_business_code, chr(10) || chr(13), '  ') AS line_of_business_code,
       translate(ledger_code_a, chr(10) || chr(13), '  ') AS ledger_code_a,
       translate(ledger_code_b, chr(10) || chr(13), '  ') AS ledger_code_b,
       translate(isinactive, chr(10) || chr(13), '  ') AS isinactive,
       strftime(date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified
FROM classes
WHERE date_last_modified >= strptime('1900-01-01 00:00:00', '%Y-%m-%d %H:%M:%S')
"""

VENDORS_SNAPSHOT_SQL = """
SELECT 1::BIGINT AS RunID,
       CAST(v.vendor_id AS VARCHAR) AS vendor_id,
       translate(v.entity_extid, chr(10) || chr(13), '  ') AS entity_extid,
       translate(v.name, chr(10) || chr(13), '  ') AS name,
       translate(v.companyname, chr(10) || chr(13), '  ') AS companyname,
       translate(v.is_person, chr(10) || chr(13), '  ') AS is_person,
       translate(v.email, chr(10) || chr(13), '  ') AS email,
       translate(v.billaddress, chr(10) || chr(13), '  ') AS billaddress,
       v.creditlimit,
       strftime(v.create_date, '%Y-%m-%d %H:%M:%S') AS create_date,
       CAST(v.currency_id AS VARCHAR) AS currency_id,
       CAST(v.line_of_business_id AS VARCHAR) AS line_of_business_id,
       CAST(v.subsidiary AS VARCHAR) AS subsidiary,
       CAST(v.vendor_type_id AS VARCHAR) AS vendor_type_id,
       translate(v.is_inactive, chr(10) || chr(13), '  ') AS is_inactive,
       strftime(v.date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified,
       translate(c.name, chr(10) || chr(13), '  ') AS currency_name,
       translate(s.name, chr(10) || chr(13), '  ') AS subsidiary_name,
       translate(lob.name, chr(10) || chr(13), '  ') AS line_of_business,
       translate(vt.name, chr(10) || chr(13), '  ') AS vendor_type
FROM vendor_master v
LEFT JOIN currencies c ON v.currency_id = c.currency_id
LEFT JOIN subsidiaries s ON v.subsidiary = s.subsidiary_id
LEFT JOIN (SELECT * FROM custom_lists WHERE list_name = 'line_of_business') lob
       ON v.line_of_business_id = lob.entry_id
LEFT JOIN (SELECT * FROM custom_lists WHERE list_name = 'vendor_type') vt
       ON v.vendor_type_id = vt.entry_id
WHERE v.date_last_modified >= TIMESTAMP '1900-01-01 00:00:00'
"""

EMPLOYEES_SNAPSHOT_SQL = """
SELECT 1::BIGINT AS RunID,
       CAST(e.employee_id AS VARCHAR) AS employee_id,
       CAST(e.supervisor_id AS VARCHAR) AS supervisor_id,
       CAST(e.approver_id AS VARCHAR) AS approver_id,
       CAST(e.subsidiary_id AS VARCHAR) AS subsidiary_id,
       CAST(e.class_id AS VARCHAR) AS class_id,
       CAST(e.location_id AS VARCHAR) AS location_id,
       CAST(e.department_id AS VARCHAR) AS department_id,
       translate(e.entityid, chr(10) || chr(13), '  ') AS entityid,
       translate(e.firstname, chr(10) || chr(13), '  ') AS firstname,
       translate(e.lastname, chr(10) || chr(13), '  ') AS lastname,
       translate(e.name, chr(10) || chr(13), '  ') AS name,
       translate(e.full_name, chr(10) || chr(13), '  ') AS full_name,
       translate(e.jobtitle, chr(10) || chr(13), '  ') AS jobtitle,
       translate(e.email, chr(10) || chr(13), '  ') AS email,
       translate(e.isinactive, chr(10) || chr(13), '  ') AS isinactive,
       strftime(e.hire_date, '%Y-%m-%d %H:%M:%S') AS hire_date,
       strftime(e.date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified,
       translate(s.name, chr(10) || chr(13), '  ') AS subsidiary_name,
       translate(sup.name, chr(10) || chr(13), '  ') AS supervisor_name,
       translate(app.name, chr(10) || chr(13), '  ') AS approver_name,
       translate(cl.name, chr(10) || chr(13), '  ') AS class_name,
       translate(lo.name, chr(10) || chr(13), '  ') AS location_name,
       translate(d.name, chr(10) || chr(13), '  ') AS department
FROM employees e
JOIN subsidiaries s ON e.subsidiary_id = s.subsidiary_id
LEFT JOIN employees sup ON e.supervisor_id = sup.employee_id
LEFT JOIN employees app ON e.approver_id = app.employee_id
LEFT JOIN classes cl ON e.class_id = cl.class_id
LEFT JOIN locations lo ON e.location_id = lo.location_id
LEFT JOIN (SELECT * FROM custom_lists WHERE list_name = 'department') d ON e.department_id = d.entry_id
WHERE e.date_last_modified >= TIMESTAMP '1900-01-01 00:00:00'
"""

ITEMS_SNAPSHOT_SQL = """
WITH lists AS (SELECT * FROM custom_lists),
acct AS (
  SELECT entry_id,
         CASE WHEN code IS NULL AND name IS NULL THEN NULL
              ELSE concat_ws(' ', code, name) END AS label
  FROM lists WHERE list_name = 'account'
)
SELECT 1::BIGINT AS RunID,
       CAST(i.item_id AS VARCHAR) AS item_id,
       CAST(i.parent_id AS VARCHAR) AS parent_id,
       translate(i.itemid, chr(10) || chr(13), '  ') AS itemid,
       translate(i.displayname, chr(10) || chr(13), '  ') AS displayname,
       translate(i.salesdescription, chr(10) || chr(13), '  ') AS salesdescription,
       i.cost,
       translate(i.isinactive, chr(10) || chr(13), '  ') AS isinactive,
       strftime(i.date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified,
       translate(s.name, chr(10) || chr(13), '  ') AS subsidiary_name,
       translate(p.itemid, chr(10) || chr(13), '  ') AS parent_item,
       translate(cl.name, chr(10) || chr(13), '  ') AS class_name,
       translate(dep.name, chr(10) || chr(13), '  ') AS department,
       translate(lo.name, chr(10) || chr(13), '  ') AS location_name,
       translate(v.name, chr(10) || chr(13), '  ') AS vendor_name,
       translate(isbn.name, chr(10) || chr(13), '  ') AS isbn,
       translate(it.name, chr(10) || chr(13), '  ') AS item_type,
       translate(pc.name, chr(10) || chr(13), '  ') AS product_category,
       translate(pcl.name, chr(10) || chr(13), '  ') AS product_classification,
       translate(pt.name, chr(10) || chr(13), '  ') AS product_type,
       translate(sf.name, chr(10) || chr(13), '  ') AS series_family,
       translate(a1.label, chr(10) || chr(13), '  ') AS asset_account,
       translate(a2.label, chr(10) || chr(13), '  ') AS expense_account,
       translate(a3.label, chr(10) || chr(13), '  ') AS income_account,
       translate(a4.label, chr(10) || chr(13), '  ') AS bill_exch_rate_var_account,
       translate(a5.label, chr(10) || chr(13), '  ') AS bill_price_variance_account,
       translate(a6.label, chr(10) || chr(13), '  ') AS bill_qty_variance_account,
       translate(a7.label, chr(10) || chr(13), '  ') AS prod_price_var_account,
       translate(a8.label, chr(10) || chr(13), '  ') AS prod_qty_var_account
FROM item_master i
JOIN item_subsidiary_map m ON m.item_id = i.item_id
JOIN subsidiaries s ON s.subsidiary_id = m.subsidiary_id AND s.name = 'Ember Inc.'
LEFT JOIN item_master p ON i.parent_id = p.item_id
LEFT JOIN classes cl ON i.class_id = cl.class_id
LEFT JOIN (SELECT * FROM lists WHERE list_name = 'department') dep ON i.department_id = dep.entry_id
LEFT JOIN locations lo ON i.location_id = lo.location_id
LEFT JOIN vendor_master v ON i.vendor_id = v.vendor_id
LEFT JOIN (SELECT * FROM lists WHERE list_name = 'isbn') isbn ON i.isbn_id = isbn.entry_id
LEFT JOIN (SELECT * FROM lists WHERE list_name = 'item_type') it ON i.item_type_id = it.entry_id
LEFT JOIN (SELECT * FROM lists WHERE list_name = 'product_category') pc ON i.product_category_id = pc.entry_id
LEFT JOIN (SELECT * FROM lists WHERE list_name = 'product_classification') pcl
       ON i.product_classification_id = pcl.entry_id
LEFT JOIN (SELECT * FROM lists WHERE list_name = 'product_type') pt ON i.product_type_id = pt.entry_id
LEFT JOIN (SELECT * FROM lists WHERE list_name = 'series_family') sf ON i.series_family_id = sf.entry_id
LEFT JOIN acct a1 ON i.asset_account_id = a1.entry_id
LEFT JOIN acct a2 ON i.expense_account_id = a2.entry_id
LEFT JOIN acct a3 ON i.income_account_id = a3.entry_id
LEFT JOIN acct a4 ON i.bill_exch_rate_var_account_id = a4.entry_id
LEFT JOIN acct a5 ON i.bill_price_variance_account_id = a5.entry_id
LEFT JOIN acct a6 ON i.bill_qty_variance_account_id = a6.entry_id
LEFT JOIN acct a7 ON i.prod_price_var_account_id = a7.entry_id
LEFT JOIN acct a8 ON i.prod_qty_var_account_id = a8.entry_id
WHERE i.date_last_modified >= TIMESTAMP '1900-01-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM lists t
                  WHERE t.list_name = 'tax_item' AND t.item_id = i.item_id)
"""

PURCHASE_ORDERS_EXTRACT_SQL = """
SELECT 1::BIGINT AS RunID,
       CAST(transaction_id AS VARCHAR) AS transaction_id,
       translate(tranid, chr(10) || chr(13), '') AS tranid,
       translate(transaction_number, chr(10) || chr(13), '') AS transaction_number,
       translate(transaction_type, chr(10) || chr(13), '') AS transaction_type,
       translate(transaction_extid, chr(10) || chr(13), '') AS transaction_extid,
       CAST(entity_id AS VARCHAR) AS entity_id,
       CAST(currency_id AS VARCHAR) AS currency_id,
       exchange_rate,
       CAST(payment_terms_id AS VARCHAR) AS payment_terms_id,
       CAST(location_id AS VARCHAR) AS location_id,
       CAST(subsidiary_id AS VARCHAR) AS subsidiary_id,
       CAST(created_by_id AS VARCHAR) AS created_by_id,
       CAST(po_approver_id AS VARCHAR) AS po_approver_id,
       CAST(custom_form_id AS VARCHAR) AS custom_form_id,
       translate(status, chr(10) || chr(13), '') AS status,
       translate(approval_status, chr(10) || chr(13), '') AS approval_status,
       translate(closed, chr(10) || chr(13), '') AS closed,
       translate(incoterm, chr(10) || chr(13), '') AS incoterm,
       strftime(trandate, '%Y-%m-%d %H:%M:%S') AS trandate,
       strftime(create_date, '%Y-%m-%d %H:%M:%S') AS create_date,
       strftime(due_date, '%Y-%m-%d %H:%M:%S') AS due_date,
       strftime(date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified,
       total_amount,
       translate(memo, chr(10) || chr(13), '') AS memo,
       translate(billaddress, chr(10) || chr(13), '') AS billaddress,
       translate(shipaddress, chr(10) || chr(13), '') AS shipaddress,
       translate(special_instructions, chr(10) || chr(13), '') AS special_instructions
FROM transactions
WHERE transaction_type = 'Purchase Order'
  AND date_last_modified >= TIMESTAMP '1900-01-01 00:00:00'
"""

LOCATIONS_SNAPSHOT_SQL = """
SELECT 1::BIGINT AS RunID,
       CAST(location_id AS VARCHAR) AS location_id,
       CAST(parent_id AS VARCHAR) AS parent_id,
       translate(name, chr(10) || chr(13), '  ') AS name,
       translate(address, chr(10) || chr(13), '  ') AS address,
       translate(isinactive, chr(10) || chr(13), '  ') AS isinactive,
       strftime(date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified
FROM locations
WHERE date_last_modified >= TIMESTAMP '1900-01-01 00:00:00'
"""

TAX_ITEMS_SNAPSHOT_SQL = """
SELECT 1::BIGINT AS RunID,
       CAST(entry_id AS VARCHAR) AS entry_id,
       translate(code, chr(10) || chr(13), '  ') AS code,
       translate(name, chr(10) || chr(13), '  ') AS name,
       CAST(item_id AS VARCHAR) AS item_id,
       translate(is_inactive, chr(10) || chr(13), '  ') AS is_inactive,
       strftime(date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified
FROM custom_lists
WHERE list_name = 'tax_item' AND date_last_modified >= TIMESTAMP '1900-01-01 00:00:00'
"""

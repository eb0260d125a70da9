"""Keeps an application's tables and identity links in sync with a CRM, using Apache Spark."""

from linkwright.entities import EntitySpec
from linkwright.operators.merge import MergeRule
from linkwright.plans.setup import initialise
from linkwright.sources.crm import CrmTables
from linkwright.sources.tables import ParquetTables
from linkwright.storage.warehouse import Warehouse

__all__ = [
    "CrmTables",
    "EntitySpec",
    "MergeRule",
    "ParquetTables",
    "Warehouse",
    "initialise",
]

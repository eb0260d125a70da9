"""Sync entity definitions: each entity's CRM fields, landed column names and target table."""

import dataclasses
import re
from collections.abc import Mapping
from dataclasses import dataclass

VERSION_COLUMN = "last_modified"

# Configured names end up in column expressions, CRM queries and file names.
_FIELD_NAME_PATTERN = re.compile(r"[A-Za-z]\w*(\.\w+)?", re.ASCII)


def to_column_name(field: str) -> str:
    """The column name of a CRM field: `Organisation__r.Id` becomes `organisation__r_id`."""
    return field.lower().replace(".", "_")


@dataclass(frozen=True)
class ParentRelation:
    """A parent lookup: the foreign key `via` references CRM table `source`, whose fields are prefixed by `name`."""

    name: str
    source: str
    via: str


@dataclass(frozen=True)
class ChildRelation:
    """Child records of `crm_object`, stored in table `source`, that reference their parent by foreign key `via`."""

    crm_object: str
    source: str
    via: str


@dataclass(frozen=True)
class EntitySpec:
    """Configuration for one CRM extract.

    `entity` identifies its watermark and statistics, and `model` is its application object type. Records of
    `crm_object` are read from the table `source`. `fields` use the CRM's spelling; `renames` are applied
    simultaneously to their flattened names. Rows of the table `target` are joined to records on the `match`
    columns and have their `update` columns overwritten. `filled_from` maps target columns to landed columns
    where the names differ. A full refresh first clears the `reset` columns. If `childless` is set, only
    records with no children in that relation are extracted.
    """

    entity: str
    model: str
    crm_object: str
    source: str
    fields: tuple[str, ...]
    renames: Mapping[str, str]
    target: str | None = None
    match: tuple[str, ...] = ()
    update: tuple[str, ...] = ()
    reset: tuple[str, ...] = ()
    filled_from: Mapping[str, str] = dataclasses.field(default_factory=dict)
    parent: ParentRelation | None = None
    childless: ChildRelation | None = None

    def __post_init__(self) -> None:
        names = (
            self.entity,
            self.model,
            self.crm_object,
            *self.fields,
            *self.columns,
            *self.update,
        )
        invalid_names = [
            name for name in names if not _FIELD_NAME_PATTERN.fullmatch(name)
        ]
        if invalid_names:
            raise ValueError(
                f"{self.entity}: the names {invalid_names} may hold only letters, digits and _"
            )
        conflicting_fields = [
            field for field in self.fields if self.columns.count(self.column(field)) > 1
        ]
        if conflicting_fields:
            raise ValueError(
                f"{self.entity}: the fields {conflicting_fields} would share a column name"
            )
        missing_columns = sorted(set(self.applied_columns) - set(self.columns))
        if missing_columns:
            raise ValueError(
                f"{self.entity}: {missing_columns} are matched or updated but not extracted"
            )
        relation_names = {
            field.partition(".")[0] for field in self.fields if "." in field
        }
        if relation_names != ({self.parent.name} if self.parent else set()):
            raise ValueError(
                f"{self.entity}: dotted fields and `parent` must name the same relation"
            )

    @classmethod
    def from_dict(cls, config: Mapping) -> "EntitySpec":
        """Build a spec from parsed JSON, as found in configuration files and manifests."""
        kwargs = {
            name: tuple(value) if type(value) is list else value
            for name, value in config.items()
        }
        for name, relation_cls in (
            ("parent", ParentRelation),
            ("childless", ChildRelation),
        ):
            if kwargs.get(name):
                kwargs[name] = relation_cls(**kwargs[name])
        return cls(**kwargs)

    def column(self, field: str) -> str:
        """Return the landed column name for a CRM field."""
        return self.renames.get(to_column_name(field), to_column_name(field))

    @property
    def columns(self) -> tuple[str, ...]:
        """All landed columns, including the version column used to rank conflicting records."""
        return (*map(self.column, self.fields), "model", VERSION_COLUMN)

    @property
    def applied_columns(self) -> tuple[str, ...]:
        """The landed columns corresponding to `match` and `update`, in that order."""
        return tuple(
            self.filled_from.get(name, name) for name in (*self.match, *self.update)
        )

    @property
    def applied_fields(self) -> tuple[str, ...]:
        return tuple(
            field for field in self.fields if self.column(field) in self.applied_columns
        )

    @property
    def own_fields(self) -> tuple[str, ...]:
        return tuple(field for field in self.fields if "." not in field)

    @property
    def parent_fields(self) -> tuple[str, ...]:
        return tuple(field.partition(".")[2] for field in self.fields if "." in field)

    def without_parent(self) -> "EntitySpec":
        """Return a copy of the spec without the parent's fields, which avoids a join."""
        return dataclasses.replace(self, fields=self.own_fields, parent=None)


ORGANISATION = EntitySpec(
    entity="organisation",
    model="organisation",
    crm_object="Account",
    source="crm_accounts",
    fields=("Id", "Name", "external_id__c"),
    renames={"external_id__c": "id", "id": "crm_id"},
    target="app_organisations",
    match=("id",),
    update=("crm_id",),
    reset=("crm_id",),
)

DOMAIN = EntitySpec(
    entity="domainRelation",
    model="domain",
    crm_object="Domain__c",
    source="crm_domains",
    fields=(
        "Id",
        "Name",
        "Organisation__c",
        "Parent_domain__c",
        "Public_suffix__c",
        "Organisation__r.Id",
        "Organisation__r.Name",
        "external_id__c",
    ),
    renames={"external_id__c": "id", "id": "crm_id"},
    target="app_domains",
    match=("id",),
    update=("crm_id",),
    reset=("crm_id", "crm_organisation_id"),
    filled_from={"crm_organisation_id": "organisation__c"},
    parent=ParentRelation(
        "Organisation__r", source="crm_accounts", via="Organisation__c"
    ),
)

# Variant of the domain sync that also updates each domain's owner.
DOMAIN_WITH_OWNER = dataclasses.replace(
    DOMAIN, update=("crm_id", "crm_organisation_id")
)

ORPHAN = EntitySpec(
    entity="orphanOrganisation",
    model="orphan",
    crm_object="Account",
    source="crm_accounts",
    fields=("Id", "Name", "external_id__c"),
    renames={"external_id__c": "object_id", "id": "crm_id"},
    childless=ChildRelation("Domain__c", source="crm_domains", via="Organisation__c"),
)

SYNCED_ENTITIES = (ORGANISATION, DOMAIN)
SYNCED_MODELS = tuple(spec.model for spec in SYNCED_ENTITIES)
ALL_ENTITIES = (*SYNCED_ENTITIES, ORPHAN)

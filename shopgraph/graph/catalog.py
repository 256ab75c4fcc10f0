"""Graph schema: node labels with their file headers and property types, and the relationships between them.

Loaders and checks are driven by this catalog, so adding a label or relationship requires no other code changes.
"""

from __future__ import annotations

from dataclasses import dataclass

# Property data types, as Spark SQL type names.
TEXT = "string"
NUMBER = "double"
INTEGER = "bigint"
DATE = "date"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Property:
    """A node property, populated from the first non-missing value among the ``headers`` columns.

    ``extract_headers`` are its column names in planning database extracts. Manually maintained files cannot use them.
    """

    name: str
    kind: str
    headers: tuple[str, ...]
    extract_headers: tuple[str, ...]

    def accepted_headers(self, with_extracts: bool) -> tuple[str, ...]:
        return self.headers + self.extract_headers if with_extracts else self.headers


def _file_property(
    headers: str, data_type: str = TEXT, extract: str | None = None
) -> Property:
    """Define a node file property. ``headers`` is slash-separated (``a/b``), and the first is the property name."""
    names = tuple(headers.split("/"))
    return Property(names[0], data_type, names, (extract,) if extract else ())


def _extract_only_property(headers: str, data_type: str = TEXT) -> Property:
    """Define a property that only the planning database supplies."""
    names = tuple(headers.split("/"))
    return Property(names[0], data_type, (), names)


@dataclass(frozen=True)
class NodeLabel:
    """A node type. ``id_column`` is its key column in DataFrames, so nodes and edges can be joined by column name."""

    name: str
    id_column: str
    key_aliases: tuple[str, ...]
    properties: tuple[Property, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.id_column, *(prop.name for prop in self.properties))

    @property
    def key_headers(self) -> tuple[str, ...]:
        return (*self.key_aliases, "id")

    def headers(self, with_extracts: bool) -> tuple[str, ...]:
        """Return all headers read when loading this label's files."""
        return self.key_headers + sum(
            (prop.accepted_headers(with_extracts) for prop in self.properties), ()
        )


def _label(
    name: str, id_column: str, key_aliases: str, *properties: Property | str
) -> NodeLabel:
    resolved_properties = tuple(
        _file_property(prop) if isinstance(prop, str) else prop for prop in properties
    )
    return NodeLabel(
        name, id_column, tuple(key_aliases.split("/")), resolved_properties
    )


PART = _label(
    "Part",
    "part_id",
    "partId/partNo",
    "name/partName",
    "uom",
    _extract_only_property("partType"),
    _extract_only_property("partSpec"),
)
BOM = _label(
    "BOM",
    "bom_id",
    "bomId",
    "version",
    "siteId",
    "note",
    _extract_only_property("forPartId"),
)
BOM_COMPONENT = _label(
    "BOMComponent",
    "bom_component_id",
    "bomComponentId/componentId",
    _file_property("quantity", NUMBER),
    "uom",
    "effectiveFrom/bomEffectiveFrom",
    "effectiveTo/bomEffectiveTo",
    _file_property("sequence", INTEGER, extract="componentNo"),
    _extract_only_property("bomId"),
    _extract_only_property("childPartId"),
    _extract_only_property("scrapRate", NUMBER),
    _extract_only_property("altGroup"),
    _extract_only_property("partType"),
    _extract_only_property("note"),
)
SALES_ORDER = _label(
    "SalesOrder",
    "sales_order_id",
    "salesOrderId/orderNo",
    _file_property("orderDate", DATE),
    _file_property("customerCode", extract="customerId"),
    _extract_only_property("orderNo"),
    _extract_only_property("orderRequestedDueDate", DATE),
    _extract_only_property("currency"),
    _extract_only_property("salesOrderStatus"),
)
ORDER_ITEM = _label(
    "SalesOrderItem",
    "item_id",
    "salesOrderItemId/orderItemId/itemId",
    _file_property("lineNo", INTEGER, extract="seqNo"),
    "partId/partNo",
    _file_property("qtyOrdered", NUMBER, extract="requiredQuantity"),
    _file_property("dueDate", DATE, extract="itemRequestedDueDate"),
)
WORK_ORDER = _label(
    "WorkOrder",
    "work_order_id",
    "workOrderId/workOrderNo/woId",
    _file_property("status", extract="workOrderStatus"),
    "partId/partNo",
    _file_property("qtyPlanned", NUMBER, extract="workOrderQuantityPlanned"),
    _file_property("startDate", DATE),
    _file_property("dueDate", DATE),
    _extract_only_property("workOrderNo"),
)
PROCESS = _label(
    "Process",
    "process_id",
    "processId",
    "name",
    _extract_only_property("isOutsourced"),
    _extract_only_property("createDatetime", TIME),
    _extract_only_property("updateDatetime", TIME),
)
WORK_CENTER = _label(
    "WorkCenter",
    "work_center_id",
    "workCenterId",
    _file_property("name", extract="workCenterName"),
    "department",
    _extract_only_property("region/regionCode"),
    _extract_only_property("calendarId"),
    _extract_only_property("workCenterStatus"),
)
SEGMENT = _label(
    "ProductSegment",
    "segment_id",
    "segmentId/productSegmentId",
    _file_property("sequence", INTEGER),
    "name/segmentName",
)
SYSTEM = _label(
    "System",
    "system_name",
    "name/systemName",
    "systemId",
    "type",
    "version",
    "note",
)
RECEIPT = _label(
    "OutsourcedGoodsReceipt",
    "receipt_id",
    "ogrId/docId/outsourcedGoodsReceiptId",
    "receiptNo",
    "vendorId",
    "status",
    _file_property("receiptDate", DATE),
)
ROUTING = _label(
    "ProductionRouting",
    "routing_id",
    "productionRoutingId/routingId",
    "version/routingVersion",
    "siteId",
    "isCurrentRouting",
    "routingEffectiveFrom",
    "routingEffectiveTo",
)
STEP = _label(
    "ProductionKanban",
    "step_id",
    "productionKanbanId/kanbanId",
    "isControl",
    "isTaktPoint",
    "isMarkAsDelete",
    _file_property("expectStartDatetime", TIME),
    _file_property("expectEndDatetime", TIME),
    _file_property("quantityPlanned", NUMBER),
    _file_property("quantityCompleted", NUMBER),
)
REPORT = _label(
    "ProductionReport",
    "report_id",
    "productionReportId/reportId",
    _file_property("qty/quantityCompleted", NUMBER),
    _file_property("quantityScrapped", NUMBER),
    _file_property("actualStartTime", TIME),
    _file_property("actualEndTime", TIME),
)
OPERATOR = _label(
    "Operator",
    "operator_id",
    "operatorId/agentId",
    "name",
    "employeeNo",
)
CLERK = _label(
    "WarehouseClerk",
    "clerk_id",
    "warehouseClerkId/agentId",
    "name",
    "employeeNo",
    "warehouseId",
)
SUBCONTRACTOR = _label(
    "Subcontractor",
    "subcontractor_id",
    "subcontractorId/agentId",
    "name",
    "vendorCode",
    "contactName",
    "phone",
)
SCHEDULE = _label(
    "OperationsSchedule",
    "schedule_id",
    "operationsScheduleId",
    _file_property("createdAt", TIME),
    "scheduleStatus",
    "productionPlannerId",
)
ACTUAL_DATA_BOX = _label(
    "ActualDataBox",
    "actual_box_id",
    "actualDataBoxId",
    _file_property("cycleTime", NUMBER),
    _file_property("modifiedAt", TIME),
    _file_property("createdAt", TIME),
)
PROCESS_DATA_BOX = _label(
    "ProcessDataBox",
    "data_box_id",
    "processDataBoxId",
    _file_property("cycleTime", NUMBER),
    _file_property("WaitingTime", NUMBER),
    _file_property("changeOverTime", NUMBER),
)

LABELS = (
    PART,
    BOM,
    BOM_COMPONENT,
    SALES_ORDER,
    ORDER_ITEM,
    WORK_ORDER,
    PROCESS,
    WORK_CENTER,
    SEGMENT,
    SYSTEM,
    RECEIPT,
    ROUTING,
    STEP,
    REPORT,
    OPERATOR,
    CLERK,
    SUBCONTRACTOR,
    SCHEDULE,
    ACTUAL_DATA_BOX,
    PROCESS_DATA_BOX,
)


@dataclass(frozen=True)
class Relation:
    """A static edge type. An edge is created only if both endpoint nodes exist."""

    source: NodeLabel
    type: str
    target: NodeLabel
    # Edge file header for the target key. Takes precedence over the target label's own headers.
    target_alias: str | None = None

    @property
    def name(self) -> str:
        return f"{self.source.name}-{self.type}-{self.target.name}"

    @property
    def target_headers(self) -> tuple[str, ...]:
        return (*filter(None, [self.target_alias]), *self.target.key_aliases, "id2")

    @property
    def file_headers(self) -> tuple[str, str]:
        """The source and target headers that an extract writes."""
        return self.source.key_headers[0], self.target_headers[0]


HAS_ITEM = Relation(SALES_ORDER, "HAS_ITEM", ORDER_ITEM)
REQUIRED_PART = Relation(ORDER_ITEM, "REQUIRED_PART", PART)
CREATES_WORK_ORDER = Relation(ORDER_ITEM, "CREATES_WORK_ORDER", WORK_ORDER)
HAS_BOM = Relation(PART, "HAS_BOM", BOM)
INCLUDES_COMPONENT = Relation(BOM, "INCLUDES_COMPONENT", BOM_COMPONENT)
CONSUMES_CHILD_PART = Relation(
    BOM_COMPONENT, "CONSUMES_CHILD_PART", PART, target_alias="childPartId"
)
HAS_ROUTING = Relation(PART, "HAS_PRODUCTION_ROUTING", ROUTING)
HAS_SEGMENT = Relation(ROUTING, "HAS_ORDERED_SEGMENT", SEGMENT)
REALIZES = Relation(SEGMENT, "REALIZES", PROCESS)
HAS_ACTUAL_DATA_BOX = Relation(SEGMENT, "HAS_ACTUAL_DATA_BOX", ACTUAL_DATA_BOX)
HAS_PROCESS_DATA_BOX = Relation(PROCESS, "HAS_PROCESS_DATA_BOX", PROCESS_DATA_BOX)
HAS_STEP = Relation(SCHEDULE, "HAS_PRODUCTION_KANBAN", STEP)
STEP_OF_WORK_ORDER = Relation(STEP, "BELONGS_TO_WORK_ORDER", WORK_ORDER)
STEP_OF_SEGMENT = Relation(STEP, "EXECUTES_PRODUCT_SEGMENT", SEGMENT)
STEP_AT_CENTER = Relation(STEP, "SCHEDULED_AT_WORK_CENTER", WORK_CENTER)
REPORT_FOR_SEGMENT = Relation(REPORT, "FOR_PRODUCT_SEGMENT", SEGMENT)
REPORT_BY_OPERATOR = Relation(REPORT, "PERFORMED_BY", OPERATOR)
REPORT_ON_STEP = Relation(REPORT, "RELATES_TO", STEP)

# Relationships grouped by source: the planning database or edge files.
EXTRACTED_RELATIONS = (
    HAS_ITEM,
    REQUIRED_PART,
    CREATES_WORK_ORDER,
    HAS_BOM,
    INCLUDES_COMPONENT,
    CONSUMES_CHILD_PART,
)
FILE_RELATIONS = (
    HAS_ROUTING,
    HAS_SEGMENT,
    REALIZES,
    HAS_ACTUAL_DATA_BOX,
    HAS_PROCESS_DATA_BOX,
    HAS_STEP,
    STEP_OF_WORK_ORDER,
    STEP_OF_SEGMENT,
    STEP_AT_CENTER,
    REPORT_FOR_SEGMENT,
    REPORT_BY_OPERATOR,
    REPORT_ON_STEP,
)
RELATIONS = {
    relation.type: relation for relation in EXTRACTED_RELATIONS + FILE_RELATIONS
}


@dataclass(frozen=True)
class EventRelation:
    """An edge type from an event to the node referenced by its ``column``. Missing target nodes are created."""

    type: str
    target: str
    column: str

    @property
    def name(self) -> str:
        return f"Event-{self.type}-{self.target}"


IN_THREAD = EventRelation("IN_THREAD", "Thread", "thread_id")
FOR_WORK_ORDER = EventRelation("RELATES_TO", WORK_ORDER.name, WORK_ORDER.id_column)
AT_SEGMENT = EventRelation("AT_SEGMENT", SEGMENT.name, SEGMENT.id_column)
BY_AGENT = EventRelation("PERFORMED_BY", "Agent", "agent_id")
RECORDED_IN = EventRelation("RECORDED_IN", SYSTEM.name, SYSTEM.id_column)
PRODUCES = EventRelation("PRODUCES", RECEIPT.name, "produced_receipt_id")
USES = EventRelation("USES", RECEIPT.name, "used_receipt_id")

EVENT_RELATIONS = (
    IN_THREAD,
    FOR_WORK_ORDER,
    AT_SEGMENT,
    BY_AGENT,
    RECORDED_IN,
    PRODUCES,
    USES,
)
# Relations whose targets can also be loaded from node files. Until then, the target is a stub: a node with only a key.
STUB_RELATIONS = (FOR_WORK_ORDER, AT_SEGMENT, RECORDED_IN, PRODUCES, USES)
STUB_LABELS = (WORK_ORDER, SEGMENT, SYSTEM, RECEIPT)

# Event types with special handling in loads and reports.
CHECK_IN = "OperationCheckIn"
CHECK_OUT = "OperationCheckOut"
ISSUE_RECEIPT = "GenerateOutsourcedGoodsReceipt"
RECEIVE_OUTSOURCED = "ReceiveOutsourcedToWarehouse"
COMPLETE_WORK_ORDER = "CompleteWorkOrder"

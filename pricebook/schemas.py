"""Column specs and output schemas.

The SKU catalogue carries capabilities as a list of ``{name, value}`` pairs in
which every value is text.  Each typed SKU table reads a fixed set of capability
names and gives each one a column type.  Keeping these specs as data lets one
builder serve every SKU table (see :mod:`pricebook.operators.sku_tables`).
"""

from __future__ import annotations

from dataclasses import dataclass

DECIMAL = "decimal(24,10)"

# Capabilities of a virtual machine SKU, in table column order, with their types.
# Names are matched exactly (case-sensitive) against the catalogue's capability names.
VM_CAPABILITIES: tuple[tuple[str, str], ...] = (
    ("LowPriorityCapable", "boolean"),
    ("MemoryGB", "decimal"),
    ("vCPUsAvailable", "int"),
    ("CapacityReservationSupported", "boolean"),
    ("CachedDiskBytes", "decimal"),
    ("HyperVGenerations", "string"),
    ("vCPUsPerCore", "int"),
    ("MaxDataDiskCount", "int"),
    ("RdmaEnabled", "boolean"),
    ("CombinedTempDiskAndCachedIOPS", "int"),
    ("UltraSSDAvailable", "boolean"),
    ("VMDeploymentTypes", "string"),
    ("CombinedTempDiskAndCachedReadBytesPerSecond", "decimal"),
    ("RetirementDateUtc", "date"),
    ("OSVhdSizeMB", "int"),
    ("MaxResourceVolumeMB", "int"),
    ("TrustedLaunchDisabled", "boolean"),
    ("MaxWriteAcceleratorDisksAllowed", "int"),
    ("ParentSize", "string"),
    ("NvmeSizePerDiskInMiB", "int"),
    ("NvmeDiskSizeInMiB", "int"),
    ("CpuArchitectureType", "string"),
    ("UncachedDiskIOPS", "int"),
    ("vCPUs", "int"),
    ("PremiumIO", "boolean"),
    ("SupportedEphemeralOSDiskPlacements", "string"),
    ("ConfidentialComputingType", "string"),
    ("DiskControllerTypes", "string"),
    ("ACUs", "int"),
    ("MemoryPreservingMaintenanceSupported", "boolean"),
    ("EncryptionAtHostSupported", "boolean"),
    ("MaxNetworkInterfaces", "int"),
    ("HibernationSupported", "boolean"),
    ("UncachedDiskBytesPerSecond", "decimal"),
    ("EphemeralOSDiskSupported", "boolean"),
    ("GPUs", "int"),
    ("AcceleratedNetworkingEnabled", "boolean"),
    ("CombinedTempDiskAndCachedWriteBytesPerSecond", "decimal"),
)

# Capabilities of a managed disk SKU, in table column order; each column reads the
# capability of its own name.  BillingPartitionSizes is text, the rest are integers.
DISK_CAPABILITIES: tuple[tuple[str, str], ...] = (
    ("MinIopsPerGiBReadOnly", "int"),
    ("MaxIOpsReadWrite", "int"),
    ("MaxZonalFaultDomainCount", "int"),
    ("BurstCreditBucketSizeInIO", "int"),
    ("MaxBurstBandwidthMBps", "int"),
    ("MaxSizeGiB", "int"),
    ("MaxIopsPerGiBReadWrite", "int"),
    ("MinIopsReadOnly", "int"),
    ("MaxIOps", "int"),
    ("MinIOpsReadWrite", "int"),
    ("MinBandwidthMBps", "int"),
    ("MaxBandwidthMBpsReadOnly", "int"),
    ("MinIopsPerGiBReadWrite", "int"),
    ("MinIOSizeKiBps", "int"),
    ("MaxBandwidthMBpsPerformancePlus", "int"),
    ("MinBandwidthMBpsReadOnly", "int"),
    ("MaxValueOfMaxShares", "int"),
    ("MaxBurstDurationInMin", "int"),
    ("BurstCreditBucketSizeInGiB", "int"),
    ("MinBandwidthMBpsReadWrite", "int"),
    ("MaxBandwidthMBpsReadWrite", "int"),
    ("PlatformFaultDomainCount", "int"),
    ("MinIOps", "int"),
    ("MaxIOpsPerformancePlus", "int"),
    ("BillingPartitionSizes", "string"),
    ("MaxBurstIops", "int"),
    ("MinSizeGiB", "int"),
    ("MaxIopsPerGiBReadOnly", "int"),
    ("MaxBandwidthMBps", "int"),
    ("MaxIOSizeKiBps", "int"),
    ("MaxIopsReadOnly", "int"),
)

# Capabilities of a dedicated host SKU.
HOST_CAPABILITIES: tuple[tuple[str, str], ...] = (
    ("Cores", "int"),
    ("vCPUsPerCore", "int"),
    ("vCPUs", "int"),
    ("SupportsAutoplacement", "boolean"),
)

# The one capability of an availability set SKU: a whole number kept as its plain text.
AVAILABILITY_SET_CAPABILITIES: tuple[tuple[str, str], ...] = (
    ("MaximumPlatformFaultDomainCount", "int_text"),
)

# Resource types of the catalogue, as the catalogue spells them.
VIRTUAL_MACHINES = "virtualMachines"
DISKS = "disks"
HOSTS = "hostGroups/hosts"
AVAILABILITY_SETS = "availabilitySets"
SNAPSHOTS = "snapshots"
RESOURCE_TYPES = (AVAILABILITY_SETS, SNAPSHOTS, DISKS, HOSTS, VIRTUAL_MACHINES)


@dataclass(frozen=True)
class SkuTableSpec:
    """How one resource type becomes a typed table.

    ``location_mode`` is ``"single"`` when the table stores the only region of the
    locations array (virtual machines) and ``"text"`` when it keeps the array text.
    ``strict_capabilities`` rejects a capability list that is not a JSON array;
    lenient tables treat it as empty.  ``location_info_column`` is the output name
    of the raw location info JSON.
    """

    table: str
    resource_type: str
    capabilities: tuple[tuple[str, str], ...]
    location_mode: str = "text"
    strict_capabilities: bool = True
    location_info_column: str = "locationinfo"
    raw_capabilities: bool = False
    read_keys: tuple[tuple[str, str], ...] = ()

    def key_of(self, capability: str) -> str:
        """The capability key a column reads: its own name unless ``read_keys`` says otherwise."""
        return dict(self.read_keys).get(capability, capability)


VM_SPEC = SkuTableSpec("virtual_machines", VIRTUAL_MACHINES, VM_CAPABILITIES, location_mode="single")
DISK_SPEC = SkuTableSpec("disks", DISKS, DISK_CAPABILITIES)
HOST_SPEC = SkuTableSpec("hosts", HOSTS, HOST_CAPABILITIES)
AVAILABILITY_SET_SPEC = SkuTableSpec(
    "availability_sets",
    AVAILABILITY_SETS,
    AVAILABILITY_SET_CAPABILITIES,
    strict_capabilities=False,
    location_info_column="locationsinfo",
)
SNAPSHOT_SPEC = SkuTableSpec("snapshots", SNAPSHOTS, (), raw_capabilities=True)

SKU_SPECS = {s.table: s for s in (AVAILABILITY_SET_SPEC, SNAPSHOT_SPEC, DISK_SPEC, HOST_SPEC, VM_SPEC)}

# Legacy bindings, for comparing with tables loaded before columns were bound by name: the
# keys 16 disk columns were filled from.  Column name, then the capability key it reads,
# in table column order; columns not listed read their own name.
DISK_COMPAT_KEYS: tuple[tuple[str, str], ...] = (
    ("MinIopsPerGiBReadOnly", "MaxIopsPerGiBReadOnly"),
    ("MaxIOpsReadWrite", "MinIopsPerGiBReadOnly"),
    ("MaxZonalFaultDomainCount", "MaxIOpsReadWrite"),
    ("BurstCreditBucketSizeInIO", "MaxZonalFaultDomainCount"),
    ("MaxBurstBandwidthMBps", "BurstCreditBucketSizeInIO"),
    ("MaxSizeGiB", "MaxBurstBandwidthMBps"),
    ("MaxIopsPerGiBReadWrite", "MaxSizeGiB"),
    ("MinIopsReadOnly", "MaxIopsPerGiBReadWrite"),
    ("MaxIOps", "MinIopsReadOnly"),
    ("MinIOpsReadWrite", "MaxIOps"),
    ("MinBandwidthMBps", "MinIOpsReadWrite"),
    ("MaxBandwidthMBpsReadOnly", "MinBandwidthMBps"),
    ("MinIopsPerGiBReadWrite", "MaxBandwidthMBpsReadOnly"),
    ("MinIOSizeKiBps", "MinIopsPerGiBReadWrite"),
    ("MinBandwidthMBpsReadOnly", "MinIOSizeKiBps"),
    ("MaxValueOfMaxShares", "MinBandwidthMBpsReadOnly"),
)
# Legacy tables read the VM network-interface count under this spelling.
VM_COMPAT_KEYS: tuple[tuple[str, str], ...] = (("MaxNetworkInterfaces", "MaxNetworkInterfaceS"),)

DISK_COMPAT_SPEC = SkuTableSpec("disks", DISKS, DISK_CAPABILITIES, read_keys=DISK_COMPAT_KEYS)
VM_COMPAT_SPEC = SkuTableSpec(
    "virtual_machines", VIRTUAL_MACHINES, VM_CAPABILITIES, location_mode="single", read_keys=VM_COMPAT_KEYS
)

# Raw SKU record columns, as pulled from the catalogue (every value is text).
SKU_RECORD_COLUMNS = (
    "run_id", "subscription_id", "resource_type", "name", "tier", "size", "family", "kind",
    "capacity", "costs", "api_versions", "locations", "location_info", "restrictions", "capabilities",
)

# Maximum text lengths of rate columns; a page holding a longer text is rejected whole.
RATE_TEXT_LIMITS: tuple[tuple[str, int], ...] = (
    ("currency_code", 10),
    ("reservation_term", 50),
    ("arm_region_name", 100),
    ("location", 100),
    ("meter_id", 100),
    ("meter_name", 100),
    ("product_id", 100),
    ("sku_id", 100),
    ("product_name", 100),
    ("sku_name", 100),
    ("service_name", 100),
    ("service_id", 100),
    ("service_family", 100),
    ("unit_of_measure", 50),
    ("type", 50),
    ("arm_sku_name", 100),
)
SAVINGS_PLAN_TERM_LIMIT = 50

# Number-text columns of a price item, typed as exact decimals.
RATE_NUMBER_COLUMNS = ("tier_minimum_units", "retail_price", "unit_price")

RATES_COLUMNS = (
    "run_id", "page_id", "item_no", "currency_code", "tier_minimum_units", "reservation_term",
    "retail_price", "unit_price", "arm_region_name", "location", "effective_start_date", "meter_id",
    "meter_name", "product_id", "sku_id", "product_name", "sku_name", "service_name", "service_id",
    "service_family", "unit_of_measure", "type", "is_primary_meter_region", "arm_sku_name",
    "savings_plan_unit_price_3y", "savings_plan_retail_price_3y", "savings_plan_term_3y",
    "savings_plan_unit_price_1y", "savings_plan_retail_price_1y", "savings_plan_term_1y",
)

# The twelve hourly price measures of the VM price comparison, in output order.
MEASURES = (
    "linux_on_demand_cost",
    "linux_savings_price_1_year",
    "linux_savings_price_3_years",
    "linux_reservation_1_year",
    "linux_reservation_3_years",
    "linux_spot_cost",
    "windows_on_demand_cost",
    "windows_savings_price_1_year",
    "windows_savings_price_3_years",
    "windows_reservation_1_year",
    "windows_reservation_3_years",
    "windows_spot_cost",
)

PRICING_GROUP = ("name", "location", "instance_memory", "vcpus", "gpus")

VM_PRICING_SCHEMA = (
    "run_id bigint, name string, location string, instance_memory decimal(24,10), vcpus int, gpus int, "
    + ", ".join(f"{m} decimal(24,10)" for m in MEASURES)
)
VM_PRICING_HISTORY_SCHEMA = VM_PRICING_SCHEMA + ", run_timestamp timestamp_ntz"

# Raw input schemas, as the refresh receives them (every source value is text).
REFRESH_RUNS_SCHEMA = (
    "run_id bigint, subscription_id string, trigger string, scheduled_for timestamp_ntz, "
    "started_at timestamp_ntz, finished_at timestamp_ntz, worker string"
)
SKU_RECORDS_SCHEMA = ", ".join(
    ["run_id bigint"] + [f"{c} string" for c in SKU_RECORD_COLUMNS if c != "run_id"]
)
PRICE_PAGES_SCHEMA = (
    "page_id bigint, run_id bigint, page_no int, status int, fetched_at timestamp_ntz, "
    "received_at timestamp_ntz, next_page_link string"
)
PRICE_ITEMS_SCHEMA = (
    "page_id bigint, item_no int, currency_code string, tier_minimum_units string, reservation_term string, "
    "retail_price string, unit_price string, arm_region_name string, location string, "
    "effective_start_date string, meter_id string, meter_name string, product_id string, "
    "sku_id string, product_name string, sku_name string, service_name string, service_id string, "
    "service_family string, unit_of_measure string, type string, is_primary_meter_region boolean, "
    "arm_sku_name string, savings_plan array<struct<unit_price: string, retail_price: string, term: string>>"
)


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL schema string such as ``"a bigint, b decimal(24,10)"``."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ")[0])
            start = i + 1
    return names

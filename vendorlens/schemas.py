"""Schemas of the raw extracts and of the curated summary."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Raw purchase lines as delivered (the largest table).
PURCHASES = T.StructType([
    T.StructField("InventoryId", T.StringType()),
    T.StructField("Store", T.LongType()),
    T.StructField("Brand", T.LongType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Size", T.StringType()),
    T.StructField("VendorNumber", T.LongType()),
    T.StructField("VendorName", T.StringType()),
    T.StructField("PONumber", T.LongType()),
    T.StructField("PODate", T.TimestampType()),
    T.StructField("ReceivingDate", T.TimestampType()),
    T.StructField("PurchasePrice", MONEY),
    T.StructField("Quantity", T.LongType()),
    T.StructField("Dollars", MONEY),
    T.StructField("Classification", T.LongType()),
    T.StructField("ExtractedAt", T.TimestampType()),
])

# Vendor price list, one row per brand and vendor (not enforced).
PURCHASE_PRICES = T.StructType([
    T.StructField("Brand", T.LongType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Price", MONEY),
    T.StructField("Size", T.StringType()),
    T.StructField("Volume", T.StringType()),
    T.StructField("Classification", T.LongType()),
    T.StructField("PurchasePrice", MONEY),
    T.StructField("VendorNumber", T.LongType()),
    T.StructField("VendorName", T.StringType()),
])

# Retail sales lines; the vendor column is called VendorNo here.
RETAIL_SALES = T.StructType([
    T.StructField("InventoryId", T.StringType()),
    T.StructField("Store", T.LongType()),
    T.StructField("Brand", T.LongType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Size", T.StringType()),
    T.StructField("SalesQuantity", T.LongType()),
    T.StructField("SalesDollars", MONEY),
    T.StructField("SalesPrice", MONEY),
    T.StructField("SalesDate", T.TimestampType()),
    T.StructField("Volume", T.StringType()),
    T.StructField("Classification", T.LongType()),
    T.StructField("ExciseTax", MONEY),
    T.StructField("VendorNo", T.LongType()),
    T.StructField("VendorName", T.StringType()),
    T.StructField("ExtractedAt", T.TimestampType()),
])

# Vendor invoices, one row per purchase order.
VENDOR_INVOICE = T.StructType([
    T.StructField("VendorNumber", T.LongType()),
    T.StructField("VendorName", T.StringType()),
    T.StructField("InvoiceDate", T.TimestampType()),
    T.StructField("PONumber", T.LongType()),
    T.StructField("PODate", T.TimestampType()),
    T.StructField("PayDate", T.TimestampType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("Dollars", MONEY),
    T.StructField("Freight", MONEY),
    T.StructField("Approval", T.StringType()),
])

# The curated vendor-by-brand table, in its published column order.
SUMMARY_COLUMNS = (
    "VendorNumber", "VendorName", "Brand", "PurchasePrice", "ActualPrice",
    "TotalPurchaseQuantity", "TotalPurchaseDollars", "TotalSalesQuantity",
    "TotalSalesDollars", "TotalSalesPrice", "TotalExciseTax", "FreightCost",
    "GrossProfit", "ProfitMargin", "StockTurnover", "SalesToPurchaseRatio",
)

_SUMMARY_TYPES = {
    "VendorNumber": T.LongType(), "VendorName": T.StringType(), "Brand": T.LongType(),
    "TotalPurchaseQuantity": T.LongType(), "TotalSalesQuantity": T.LongType(),
}

SUMMARY = T.StructType([
    T.StructField(name, _SUMMARY_TYPES.get(name, T.DoubleType())) for name in SUMMARY_COLUMNS
])

# Columns each required raw table must provide for the summary build.
REQUIRED_COLUMNS = {
    "purchases": ("VendorNumber", "VendorName", "Brand", "PurchasePrice", "Quantity", "Dollars"),
    "purchase_prices": ("VendorNumber", "Brand", "Price"),
    "sales": ("VendorNo", "Brand", "SalesQuantity", "SalesDollars", "SalesPrice", "ExciseTax"),
    "vendor_invoice": ("VendorNumber", "Freight"),
}

"""Thresholds, keyword lists and labels that define the results.

The labels are results and stay in Spanish. Every taxonomy is an ordered list of
``(label, words)`` rules on lower-cased text; the first rule that matches wins.
"""

# Market-API field names holding descriptive text (substring of the lower-cased name).
TEXT_FIELD_WORDS = ("name", "description", "sector", "industry", "address", "assettype",
                    "country", "currency", "exchange", "officialsite")

# Market-API field names that hold numbers even when the value does not parse.
NUMERIC_FIELD_WORDS = ("capitalization", "ebitda", "ratio", "value", "eps", "revenue",
                       "profit", "margin", "return", "share", "growth", "price",
                       "target", "beta", "week", "moving", "average", "outstanding",
                       "float", "percent", "rating")

# Field names whose parsed values are percentages.
PERCENT_FIELD_WORDS = ("yield", "margin", "return", "growth", "percent")

# Identifier fields that are never translated, as written.
IDENTIFIER_FIELDS = ("Symbol", "Exchange", "Currency", "AssetType", "CIK", "FiscalYearEnd",
                     "Ticker", "ISIN", "CUSIP")

# Fund type from whole brochure text.
FUND_TYPE_RULES = (
    ("Conservador", ("conservador", "capital garantizado", "preservation", "preservación")),
    ("Agresivo", ("agresivo", "aggressive", "growth", "crecimiento", "accionario")),
    ("Balanceado", ("balanceado", "balanced", "mixto", "mixed", "moderado")),
    ("Dinámico", ("dinámico", "dynamic", "flexible")),
    ("Liquidez", ("liquidez", "liquidity", "money market", "monetario", "disponible")),
)

# Risk level by keyword when the text has no R1-R7 scale.
RISK_KEYWORD_RULES = (
    ("Bajo", ("riesgo bajo", "bajo riesgo", "conservador", "risk: low")),
    ("Alto", ("riesgo alto", "alto riesgo", "agresivo", "risk: high")),
    ("Medio", ("riesgo medio", "riesgo moderado", "moderado", "risk: medium")),
)

# Risk tolerance from whole brochure text.
TOLERANCE_RULES = (
    ("Baja", ("tolerancia baja", "baja tolerancia", "aversión al riesgo", "averso al riesgo")),
    ("Media", ("tolerancia media", "tolerancia moderada", "moderada tolerancia")),
    ("Alta", ("tolerancia alta", "alta tolerancia", "tolerante al riesgo")),
)

# Investor profile on the first profile line: (profile, tolerance it implies, words).
PROFILE_RULES = (
    ("Conservador", "Baja", ("conservador",)),
    ("Moderado", "Media", ("moderado", "balanceado")),
    ("Agresivo", "Alta", ("agresivo", "arriesgado")),
)

# Words that mark lines of each brochure fact.
PROFILE_LINE_WORDS = ("perfil del inversionista", "perfil inversionista")
HORIZON_LINE_WORD = "horizonte"
MANAGEMENT_FEE_WORDS = ("remun", "tac serie")
REDEMPTION_FEE_WORDS = ("comisión máxima", "comision rescate")
REDEEMABLE_WORDS = ("rescatable", "liquidez", "reembolso")
NOT_REDEEMABLE_WORDS = ("no rescatable", "sin rescate")
REDEEM_DAYS_WORDS = ("plazo de rescate", "días para rescate", "plazo para rescate")
DURATION_WORDS = ("duración", "plazo del fondo", "vigencia del fondo")
INDEFINITE_WORDS = ("indefinido", "sin plazo")
MINIMUM_WORDS = ("monto mínimo", "inversión mínima", "aporte mínimo", "capital mínimo",
                 "monto inicial", "inversión inicial", "cuota mínima", "aporte inicial mínimo")
RETURNS_WINDOW_WORDS = ("rentabilidades anualizadas", "1 año")
NET_ASSETS_WORDS = ("patrimonio serie", "patrimonio total")

# Asset category of a brochure holding; the more specific come first.
ASSET_CATEGORY_RULES = (
    ("Derivados", ("forward", "swap", "opcion", "opción", "futuro", "derivado")),
    ("Fondos Mutuos", ("cuotas", "fondo", "etf")),
    ("Renta Fija Gobierno", ("tesorería", "tesoreria", "banco central", "gobierno", "bcp", "bcu", "btp", "btu")),
    ("Acciones Internacionales", ("extranjer", "internacional", " adr")),
    ("Acciones Locales", ("accion", "acción")),
    ("Renta Fija Corporativa", ("bono", "pagaré", "pagare", "depósito", "deposito", "letra", "efecto")),
    ("Efectivo", ("caja", "efectivo", "moneda", "liquidez")),
)
ASSET_CATEGORY_DEFAULT = "Otros"

# Instrument class of a holdings-file line.
INSTRUMENT_CLASS_RULES = (
    ("Bonos Gobierno", ("bono gobierno", "treasury", "btc", "bono central", "bcp", "tesoreria")),
    ("Bonos Corporativos", ("bono empresa", "corporate bond", "bono corporativo", "empresa", "corp")),
    ("Acciones Chilenas", ("accion chile", "equity chile", "bolsa santiago", "ipsa", "chile")),
    ("Acciones Extranjeras", ("accion extranjera", "foreign equity", "international", "usa", "europe", "global")),
    ("Depósitos a Plazo", ("deposito plazo", "deposit", "plazo fijo", "tiempo deposito")),
    ("Cuotas de Fondos", ("cuota fondo", "fund share", "mutual fund", "fondo mutuo", "etf")),
    ("Instrumentos Moneda", ("moneda", "currency", "forex", "divisa", "cambio")),
    ("Derivados Financieros", ("derivado", "forward", "future", "swap", "option")),
    ("Bienes Raíces", ("real estate", "inmobiliario", "property", "reit")),
    ("Materias Primas", ("commodity", "oro", "gold", "petroleo", "oil", "copper", "cobre")),
)
SHORT_NAME_CLASS = "Instrumentos de Corto Plazo"
DATED_NAME_CLASS = "Instrumentos con Vencimiento"
OTHER_INSTRUMENT_CLASS = "Otros Instrumentos"

# Coarse instrument class of a holdings-file line.
BASIC_CLASS_RULES = (
    ("Bonos", ("bono", "bond", "btc", "treasury")),
    ("Acciones", ("accion", "equity", "stock", "share")),
    ("Depósitos a Plazo", ("deposito", "plazo", "deposit")),
    ("Cuotas de Fondos", ("cuota", "fondo", "fund")),
    ("Instrumentos de Moneda", ("moneda", "currency", "forex")),
)

# Report class of a holding.
INVESTMENT_TYPE_RULES = (
    ("Renta Fija", ("bono", "bond", "treasury", "btc")),
    ("Renta Variable", ("accion", "equity", "stock")),
    ("Depósito", ("deposito", "plazo", "deposit")),
    ("Fondo de Inversión", ("cuota", "fondo", "fund")),
)

# Asset mix of brochure holdings.
ASSET_MIX_RULES = (
    ("renta_fija", ("bono", "letra", "depósito", "deposito", "pagaré", "pagare", "efecto de comercio", "treasury")),
    ("renta_variable", ("accion", "acción", "equity", "stock")),
)
ASSET_MIX_DEFAULT = "otros"

# Holdings-file header roles, tested in this order for each header cell.
HEADER_ROLES = (
    ("instrument", ("instrumento", "instrument", "activo", "asset")),
    ("issuer", ("emisor", "issuer", "empresa", "company")),
    ("amount", ("monto", "amount", "valor", "value")),
    ("percentage", ("porcentaje", "percentage", "%", "pct")),
    ("admin", ("admin", "administradora")),
    ("fund", ("fondo", "fund")),
)
# Candidate delimiters of a holdings file, in order of preference on ties.
DELIMITERS = ("\t", ";", ",", "|")

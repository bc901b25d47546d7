"""Plain-Python statement of what the jobs compute, row by row.

Written independently of the Spark code (json, ElementTree and ``re``, one
file at a time) so tests can compare the distributed result with it on
small inputs.
"""

import json
import re
import xml.etree.ElementTree as ET
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

AS_OF = datetime(2026, 10, 1, tzinfo=timezone.utc)
_WS = re.compile(r"[\s\x1c-\x1f]+")
_DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def nz(s):
    return None if s == "" else s


def pystrip(s):
    """Strip white space at both ends (str.strip also removes U+001C..U+001F)."""
    return s.strip()


def clean(x, n):
    if x is None or x == "":
        return None
    return nz(_WS.sub(" ", x).strip(" ")[:n])


def web_sev(rd):
    words = (rd or "").split()
    w = words[0] if words else ""
    if w == "Critical":
        return "High"
    return w if w in ("High", "Medium", "Low", "Informational") else "Informational"


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return v if isinstance(v, str) else json.dumps(v)


def parse_web(body):
    try:
        d = json.loads(body)
    except Exception:
        return None
    return d if isinstance(d, dict) else None


def web_rows(files, n=10):
    """files: iterable of dicts with report_id, run_id, file_path, body."""
    out = []
    for f in files:
        d = parse_web(f["body"])
        if d is None:
            continue
        for p1, site in enumerate(d.get("site") or []):
            site = site or {}
            asset = site.get("@name")
            asset = "unknown" if asset is None else asset
            for p2, a in enumerate(site.get("alerts") or []):
                a = a or {}
                name = a.get("name")
                name = "Unknown Alert" if name is None else name
                cweid = as_text(a.get("cweid"))
                base = dict(src=0, file_path=f["file_path"], report_id=f["report_id"], pos1=p1, pos2=p2,
                            run_id=f["run_id"], scanner="ZAP", asset=nz(asset), finding_name=nz(name),
                            severity=web_sev(a.get("riskdesc")),
                            cwe=("CWE-" + cweid) if cweid else None,
                            plugin_id=nz(as_text(a.get("pluginid"))),
                            description=clean(a.get("desc"), 500), solution=clean(a.get("solution"), 300),
                            cve=None, cvss=None, scan_time=None)
                insts = a.get("instances") or []
                if not insts:
                    out.append({**base, "pos3": -1, "url_or_port": nz(asset), "evidence": None})
                for p3, i in enumerate(insts[:n]):
                    i = i or {}
                    uri = i.get("uri")
                    method = i.get("method")
                    method = "GET" if method is None else method
                    param = i.get("param") or ""
                    ev = clean(i.get("evidence"), 200) or ""
                    evidence = pystrip(f"{method} {param} | {ev}")
                    out.append({**base, "pos3": p3, "url_or_port": nz(asset if uri is None else uri),
                                "evidence": nz(evidence)})
    return out


def parse_host(body):
    try:
        return ET.fromstring(body)
    except Exception:
        return None


def host_result_elems(root):
    res = root.find("results")
    if res is None or res.find("result") is None:
        res = root.find("report/results")
    return [] if res is None else res.findall("result")


def band(score):
    if score != score:
        return "Log"
    if score >= 9:
        return "Critical"
    if score >= 7:
        return "High"
    if score >= 4:
        return "Medium"
    return "Low" if score > 0 else "Log"


def scan_time_of(root, as_of=AS_OF):
    for e in root.iter("scan_start"):
        t = (e.text or "").strip()
        try:
            return datetime.fromisoformat(t.replace("Z", "+00:00")).astimezone(timezone.utc)
        except ValueError:
            return as_of
    return as_of


def host_rows(files, as_of=AS_OF):
    out, rejects = [], []
    for f in files:
        root = parse_host(f["body"]) if f["body"].strip() else None
        if root is None:
            rejects.append(("host", f["report_id"], None, "invalid_document"))
            continue
        st = scan_time_of(root, as_of)
        for pos, r in enumerate(host_result_elems(root)):
            h, nvt = r.find("host"), r.find("nvt")
            if h is None or nvt is None:
                continue
            sev = r.find("severity")
            if sev is None:
                score, text = 0.0, "0"
            else:
                text = pystrip(sev.text or "")
                if not _DEC.match(text):
                    rejects.append(("host", f["report_id"], pos, "invalid_severity"))
                    continue
                score = float(text)
            name_el = nvt.find("name")
            refs = nvt.findall("refs/ref")
            cve = ",".join(x.get("id") for x in refs if x.get("type") == "cve" and x.get("id"))
            cwe = ",".join(x.get("id") for x in refs if x.get("type") == "cwe" and x.get("id"))
            desc = r.find("description")
            sol = nvt.find("solution")
            sol_text = (sol.text or "") if sol is not None else \
                (r.find("solution").text if r.find("solution") is not None else None)
            port = r.find("port")
            out.append(dict(
                src=1, file_path=f["file_path"], report_id=f["report_id"], pos1=pos, pos2=-1, pos3=-1,
                run_id=f["run_id"], scanner="OpenVAS", scan_time=st, asset=nz(h.text),
                url_or_port=nz(port.text) if port is not None else None,
                finding_name=nz("Unknown" if name_el is None else (name_el.text or "")),
                severity=band(score),
                cvss=Decimal(text).quantize(Decimal("0.1"), ROUND_HALF_UP),
                cve=nz(cve), cwe=nz(cwe),
                description=nz((desc.text or "")[:800]) if desc is not None else None,
                evidence_solution=nz(sol_text[:500]) if sol_text is not None else None))
    return out, rejects


def order_key(r):
    return (r["src"], r["file_path"], r["pos1"], r["pos2"], r["pos3"])


def first_per_key(rows, key):
    best = {}
    for r in sorted(rows, key=order_key):
        best.setdefault(tuple(r[k] for k in key), r)
    return list(best.values())


def dedup_web(rows):
    return first_per_key(rows, ("run_id", "finding_name", "severity", "asset"))


def dedup_merged(rows):
    return first_per_key(rows, ("run_id", "scanner", "asset", "url_or_port", "finding_name"))


# ---------------------------------------------------------------- rules
def norm_rule(r):
    def strip_or(v, default):
        return default if v is None else pystrip(v)
    conf = r.get("confidence")
    try:
        c = float(pystrip(conf)) if conf is not None else 0.5
    except ValueError:
        c = 0.5
    mt = (r.get("match_type") or "").lower()
    return dict(rule_id=r["rule_id"], match_type=mt, pattern=r.get("pattern"),
                tactic=strip_or(r.get("tactic"), "Unknown"),
                technique_id=nz(pystrip(r["technique_id"])) if r.get("technique_id") is not None else None,
                technique_name=nz(pystrip(r["technique_name"])) if r.get("technique_name") is not None else None,
                reason=strip_or(r.get("reason"), "Rule-based mapping"), confidence=c,
                known=mt in ("finding_name", "cwe", "cve"))


def rule_matches(rule, row, per_id=False):
    mt, p = rule["match_type"], rule["pattern"] or ""
    if mt == "finding_name":
        try:
            return re.search(p, row["finding_name"] or "", re.IGNORECASE) is not None
        except re.error:
            return False
    if mt == "cwe":
        cwe = row.get("cwe") or ""
        if not cwe or not p:
            return False
        if per_id:
            return any(x.strip().upper() == p.upper() for x in cwe.split(","))
        return p.upper() in cwe.upper()
    if mt == "cve":
        cve = row.get("cve") or ""
        if not cve:
            return False
        if p.startswith("/") and p.endswith("/"):
            try:
                rx = re.compile(p[1:-1], re.IGNORECASE)
            except re.error:
                return False
            ids = [x.strip() for x in cve.split(",")] if per_id else [cve]
            return any(rx.match(x) for x in ids)
        if not p:
            return False
        ids = [x.strip() for x in cve.split(",")] if per_id else [cve]
        return any(x.upper().startswith(p.upper()) for x in ids)
    return False


def apply_rules(rows, rules, per_id=False):
    rules = sorted(rules, key=lambda r: r["rule_id"])
    out = []
    for row in rows:
        hit = next((r for r in rules if rule_matches(r, row, per_id)), None)
        if hit is None:
            lab = dict(rule_id=None, attack_tactic="Unknown", attack_technique_id=None,
                       attack_technique_name=None, attack_confidence=0.0, mapping_method="rule_no_match",
                       reason="No matching rule found")
        else:
            lab = dict(rule_id=hit["rule_id"], attack_tactic=hit["tactic"],
                       attack_technique_id=hit["technique_id"], attack_technique_name=hit["technique_name"],
                       attack_confidence=hit["confidence"], mapping_method="rule", reason=hit["reason"])
        lab["needs_review"] = lab["attack_confidence"] < 0.7
        out.append({**row, **lab})
    return out


ALIASES = {"Crit": "Critical", "Sever": "Critical", "Mod": "Medium", "Moderate": "Medium"}
SCORES = {"Critical": 10, "High": 8, "Medium": 5, "Low": 2}


def canonical(s):
    if s is None:
        return "Unknown"
    t = " ".join(w[:1].upper() + w[1:].lower() for w in pystrip(s).split(" "))
    return ALIASES.get(t, t)


def tier(score):
    return "P1" if score >= 7 else "P2" if score >= 5 else "P3" if score >= 1 else "P4"


def score_rows(rows):
    out = []
    for r in rows:
        sn = canonical(r.get("severity"))
        rs = SCORES.get(sn, 0)
        out.append({**r, "severity_normalized": sn, "risk_score": rs, "priority": tier(rs)})
    return out


def ranked(rows):
    rows = sorted(rows, key=lambda r: (r["priority"], -r["risk_score"], order_key(r)))
    return [{**r, "rank": i + 1} for i, r in enumerate(rows)]


def latest_verdicts(verdicts):
    valid = ("CONFIRMED_PRESENT", "REPRODUCED", "CHECKED_NO_EXPLOIT", "NOT_REPRODUCED", "ERROR")
    best = {}
    for v in verdicts:
        st = pystrip(v["agent_status"]).upper() if v["agent_status"] is not None else None
        if st not in valid:
            continue
        k = (v["run_id"], v["scanner"], v["asset"], v["url_or_port"], v["finding_name"])
        cand = {**v, "agent_status": st}
        cur = best.get(k)
        if cur is None or (cand["checked_at"], cand["verdict_id"]) > (cur["checked_at"], cur["verdict_id"]):
            best[k] = cand
    return best


def remediation(weighted_priority, scan_time):
    d = {"P1": timedelta(hours=24), "P2": timedelta(days=7), "P3": timedelta(days=30)}.get(weighted_priority)
    return None if d is None else scan_time + d


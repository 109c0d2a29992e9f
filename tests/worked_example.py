"""Sample CSV exports for one year of a society's accounts, small enough to check by hand.

All people, payees and card barcodes are synthetic test data.
"""

from pathlib import Path

CASH_BOOK = """\
Row,Description,with,Category,Type,Amount,Incurred,Invoiced,Processed,By,bank.ID
1,Summer party tickets,Members,Events,income,"£1,200.00",10/6/2015,,5/7/2015,transfer,1
2,Summer party catering,Caterer,Events,expenditure,£300.00,12/6/2015,20/6/2015,10/7/2015,cheque,2
3,Welcome week deposit,Venue,Events,expenditure,£150.00,1/10/2015,,15/6/2015,transfer,3
4,Newspapers,Newsagent,Welfare,expenditure,£40.00,20/6/2015,,25/6/2015,cheque,4
5,Locker fees,Members,Facilities,income,£60.00,21/6/2015,,28/6/2015,cheque,5
6,Sponsorship,Sponsor,Grants,income,£500.00,2/7/2015,,2/7/2015,transfer,6
7,TV licence,Broadcaster,Facilities,expenditure,£145.50,,1/7/2015,4/7/2015,transfer,7
8,College Charges for Autumn Term,College,Accounting,income,£80.00,,,10/12/2015,transfer,8
9,College Charges for Spring Term,College,Accounting,income,£92.00,,,20/3/2016,transfer,9
10,Wine,College,Events,expenditure,£25.00,1/12/2015,,15/12/2015,bill,
11,Printing,College,Admin,expenditure,£10.00,1/3/2016,,25/3/2016,bill,
12,Room hire,College,Events,expenditure,£35.00,1/4/2016,,2/4/2016,bill,
13,Tea,Grocer,Welfare,expenditure,£12.00,5/1/2016,,6/1/2016,transfer,10
14,Biscuits,Grocer,,expenditure,£8.00,5/1/2016,,6/1/2016,transfer,10
15,Garden party tickets,Members,Events,income,£220.00,20/6/2016,,,,
16,Garden party band,Band,Events,expenditure,£180.00,20/6/2016,,25/6/2016,cheque,
17,Advance grant,College,Grants,income,£400.00,1/7/2016,,28/6/2016,transfer,11
18,Ticket refund,Member,Events,income,-£15.00,2/2/2016,,2/2/2016,cash,
19,Old invoice,Society,Facilities,income,£70.00,1/3/2015,,,,
20,Float count,,Cash Accounting,memo,£50.00,1/9/2015,,1/9/2015,cash,
21,Bar takings,Members,Events,income,£45.00,1/11/2015,,1/11/2015,cash,
22,Lost cheque,Printer,Admin,expenditure,£30.00,1/5/2016,,3/5/2016,cheque,12
"""

BANK_STATEMENT = """\
bank_order,bank.ID,Transaction.Date,Transaction.Description,Debit.Amount,Credit.Amount,Balance
1,3,16/6/2015,VENUE,£150.00,,£850.00
2,6,30/6/2015,SPONSOR,,£500.00,"£1,350.00"
3,7,30/6/2015,LICENCE,£145.50,,"£1,204.50"
4,5,1/7/2015,DEPOSIT,,£60.00,"£1,264.50"
5,4,3/7/2015,CHEQUE,£40.00,,"£1,224.50"
6,1,7/7/2015,TICKETS,,"£1,200.00","£2,424.50"
7,2,15/7/2015,CATERER PART 1,£100.00,,"£2,324.50"
8,2,20/7/2015,CATERER PART 2,£200.00,,"£2,124.50"
9,8,15/12/2015,COLLEGE,,£80.00,"£2,204.50"
10,10,8/1/2016,GROCER,£19.00,,"£2,185.50"
11,9,25/3/2016,COLLEGE,,£90.00,"£2,275.50"
12,13,30/4/2016,FEE,£5.00,,"£2,270.50"
13,11,29/6/2016,GRANT,,£400.00,"£2,670.50"
14,,30/6/2016,INTEREST,,£0.50,"£2,671.00"
"""

PREVIOUS_BILLS = """\
crsid,Payment
aa1,"-£1,020.50"
aa1,"£1,000.00"
bb2,-£10.00
bb2,£10.00
cc3,-£30.00
dd4,-£7.25
ee5,-£12.00
ff6,-£9.00
ff6,
gg7,-£4.00
"""

MEMBERS = """\
crsid,as.of,Affiliated,Member.No,Surname,Other.names
aa1,1/10/2015,No,101,Ash,Alex
aa1,1/2/2016,Yes,101,Ash,Alex
bb2,1/10/2015,Yes,102,Birch,Blair
cc3,1/10/2015,Yes,103,Cedar,Casey
cc3,1/10/2016,No,103,Cedar,Casey
ee5,1/10/2016,Yes,105,Elm,Eden
ee5,1/10/2016,Yes,205,Elm,Eden
ff6,1/10/2016,Yes,106,Fir,Frankie
gg7,1/10/2016,No,107,Gorse,Gray
gg7,,No,107,Gorse,Gray
"""

TICKET_EVENTS = """\
event_id,event_status,price,ticketed,event_name,event_time
340,1,10.00,1,Formal Hall,2016-12-06 00:00:00
341,0,30.00,1,Society Annual Dinner,2017-02-10 19:30:00
342,-1,10.00,1,Formal Hall,2017-02-17 19:30:00
343,1,5.00,1,Pub quiz,2017-02-20 20:00:00
346,1,20.00,1,Society Burns Night Supper,2017-01-25 19:00:00
348,1,10.00,1,Formal Hall,2017-03-25 00:00:00
"""

EVENT_OPTIONS = """\
event_option_id,event_id,option_price
1,341,35.00
2,341,
3,340,0.00
"""

PURCHASES = """\
purchase_id,user_id,event_id,event_option_id,ticket_status,message
1,aa1,340,,0,VB123
2,aa1,341,1,2,"vegan, card v9x8y"
3,bb2,341,2,0,Vegan
4,bb2,340,1,0,(VC456)
5,cc3,342,,0,VD789
6,cc3,343,,0,VD789
7,cc3,346,,0,VD789
8,cc3,348,,0,VD789
9,dd4,340,,1,VE000
10,dd4,340,,0,
11,ee5,340,3,0,veggy please
12,ee5,999,,0,VF111
13,ff6,340,,0,V12345
"""

DEPOSITS = """\
deposit_id,description
1,event: 340<br>ticket type: manual<br>note: door<br>
2,ticket type: online<br>
3,top-up
4,
"""

EXPORTS = {
    "cash_book": CASH_BOOK,
    "bank_statement": BANK_STATEMENT,
    "previous_bills": PREVIOUS_BILLS,
    "members": MEMBERS,
    "ticket_events": TICKET_EVENTS,
    "event_options": EVENT_OPTIONS,
    "purchases": PURCHASES,
    "deposits": DEPOSITS,
}


def write_example_exports(data_dir: Path) -> str:
    """Write each sample export to a CSV file in `data_dir` and return the directory path."""
    for table_name, csv_text in EXPORTS.items():
        (data_dir / f"{table_name}.csv").write_text(csv_text, encoding="utf-8")
    return str(data_dir)
